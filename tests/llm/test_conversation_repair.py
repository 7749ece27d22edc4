"""Tests for conversation repair. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, replace

from gaugespark.llm import derivations
from gaugespark.llm.conversation_repair import (
    repair_conversations,
    repair_report,
    explode_repaired_turns,
)
from gaugespark.llm.derivations import FINISHED, START, EditCosts
from tests.llm.made_up import EDGE_CASE_TEXTS
from tests.llm.plain_repair import reference_report

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["user", "assistant"] * 4 + [
    "system",
    "system",
    "admin",
    "tool",
    "User",
    "🙂",
    "",
    None,
]
ENDINGS = [".", ".", "!", "? \t\n", "", ". and", ".\xa0"]


def generate_malformed_conversations() -> dict[int | None, list[tuple]]:
    rng, conversations = random.Random(1), {}
    for conv_id in [*range(150), None]:
        num_turns = rng.choice([1, 2, 3, 4, 6, 9]) if conv_id else 70
        texts = [f"Line {i}{rng.choice(ENDINGS)}" for i in range(num_turns)]
        turn_numbers = [None, *range(-2, num_turns + 2)]
        rows = [
            (
                rng.choice(turn_numbers),
                rng.choice(ROLES),
                rng.choice(texts * 4 + EDGE_CASE_TEXTS[:3]),
            )
            for _ in range(num_turns)
        ]
        conversations[conv_id] = rows + rng.sample(rows, num_turns // 4)
    conversations[200] = [
        (turn, ROLES[turn % 2], text) for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    conversations[201] = [(None, "user", "Again?")] * 30
    conversations[202] = [(turn, "assistant", " ") for turn in range(12)]
    return conversations


@pytest.mark.parametrize("part_rows", [1_000, 4], ids=["whole", "cut in three levels"])
def test_report_matches_exhaustive_search(spark, part_rows):
    conversations = generate_malformed_conversations()
    turns_df = spark.createDataFrame(
        [(conv_id, *row) for conv_id, rows in conversations.items() for row in rows],
        SCHEMA,
    )
    conflicting_columns = dict.fromkeys(
        ["part", "fault", "weight", "cost", "conversation", "a.b"], lit("mine")
    )
    parts_df = repair_conversations(
        turns_df.withColumns(conflicting_columns), part_rows=part_rows
    )
    report = repair_report(parts_df).collect()
    assert len(report) == len(conversations)
    assert {row[0]: row[1:] for row in report} == {
        conv_id: reference_report(rows) for conv_id, rows in conversations.items()
    }
    assert (
        parts_df.agg(F.max(length(replace("audit", lit("I"))))).first()[0] <= part_rows
    )

    lines_by_conv = {conv_id: [] for conv_id in conversations}
    for row in explode_repaired_turns(parts_df).orderBy("turn").collect():
        assert row.turn == len(lines_by_conv[row.conv_id])
        lines_by_conv[row.conv_id].append(f"{row.role}:{row.text}")
    digests = {
        conv_id: hashlib.sha256("\n".join(lines).encode()).hexdigest()
        for conv_id, lines in lines_by_conv.items()
    }
    assert digests == {row.conv_id: row.repaired_sha256 for row in report}


def test_repaired_turns_alternate_roles(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Why?"),
        ("user", "Why?"),
        ("user", "Because."),
        ("user", "Really?"),
    ]
    turns_df = spark.createDataFrame(
        [(1, 2 * turn, *row) for turn, row in enumerate(turns)], SCHEMA
    )
    default, cheap_insert = (
        repair_conversations(turns_df, costs).first()
        for costs in (EditCosts(), EditCosts(insert=1))
    )
    assert (
        default.gaps,
        default.duplicate,
        default.illegal,
        default.cost,
        default.audit,
    ) == (4, 1, 3, 5, "KDDKR")
    assert (cheap_insert.cost, cheap_insert.audit) == (4, "KKDIKR")
    assert list(map(tuple, cheap_insert.repaired)) == [
        *turns[:2],
        ("assistant", ""),
        turns[3],
        ("assistant", "Really?"),
    ]


def test_empty_input_returns_empty_report(spark):
    parts_df = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert (
        repair_report(parts_df).collect()
        == explode_repaired_turns(parts_df).collect()
        == []
    )


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(0, 3, 1, 1)]
)
def test_segmented_search_breaks_ties_like_full_search(costs):
    rng = random.Random(2)
    for _ in range(150):
        faults = rng.choices(
            [None, None, derivations.BLANK, derivations.TRUNCATED], k=rng.randint(1, 12)
        )
        transitions = [
            derivations.turn_transitions(rng.choice("suuaax"), fault, costs)
            for fault in faults
        ]
        segments = [
            transitions[start : start + 3] for start in range(0, len(transitions), 3)
        ]
        segments[-1].append(derivations.final_transitions(costs))
        coarse_path = derivations.find_min_cost_path(
            list(map(derivations.crossings, segments)), START, FINISHED
        )
        segment_paths = (
            derivations.find_min_cost_path(
                segments[index], transition.entry, transition.exit
            )
            for index, transition in coarse_path
        )
        full_path = derivations.find_min_cost_path(
            [*transitions, derivations.final_transitions(costs)], START, FINISHED
        )
        assert [transition for path in segment_paths for _, transition in path] == [
            transition for _, transition in full_path
        ]
