"""Repair chat transcripts so that an optional system turn is followed by pairs of user and assistant turns.

Spark sorts the turns, classifies their faults and applies the edits. Python receives only each turn's role initial and
fault, from which :mod:`~gaugespark.llm.derivations` computes the minimum-cost edits.

A typical conversation is a single *part*, and its text is shuffled once. An oversized one is split into parts of
bounded size. Each part is summarised by its minimum cost between every pair of entry and exit states. These summaries
are combined in a tree reduction, and the chosen boundary states are propagated back down. Splitting does not change
the resulting edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_prepend,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    expr,
    get,
    greatest,
    inline,
    left,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    row_number,
    rpad,
    sha2,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from gaugespark.functions import div
from gaugespark.llm import derivations
from gaugespark.llm.batches import apply_row_udf, apply_batch_udf
from gaugespark.llm.corpus import sanitise_text
from gaugespark.llm.derivations import (
    BLANK,
    DUPLICATE,
    FINISHED,
    START,
    TRUNCATED,
    EditCosts,
    Transition,
)
from gaugespark.scaling.joins import Lookup, with_group_aggregates
from gaugespark.scaling.lineage import materialize_as_table
from gaugespark.scaling.ranks import with_row_numbers

FAULTS = (BLANK, DUPLICATE, TRUNCATED)
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_TURN_SORT_COLUMNS = ["turn", "role", "text"]
_PART_KEY = ["conversation", "part"]

# When sizing parts, a turn counts as one extra row for each multiple of this many bytes of text.
_ROW_BYTES = 16_384

_MOVES_TYPE = pa.list_(
    pa.struct(
        {
            "entry": pa.int32(),
            "exit": pa.int32(),
            "cost": pa.int64(),
            "letter": pa.string(),
        }
    )
)
_STEPS_TYPE = pa.list_(pa.struct({"row": pa.int32(), "role": pa.string()}))
_PLAN_TYPE = pa.struct({"cost": pa.int64(), "audit": pa.string(), "steps": _STEPS_TYPE})


def repair_conversations(
    turns_df: DataFrame, costs: EditCosts = EditCosts(), part_rows: int = 1_000
) -> DataFrame:
    """Repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are ordered by number, nulls first, with ties broken by role and text. Each turn is assigned the first fault
    that applies: *blank*, *duplicate* (same role and text as an earlier turn) or *truncated* (not ending in ``.``,
    ``!`` or ``?``). Blank and duplicate turns are deleted. Others may be kept, reassigned a role or deleted, and empty
    turns may be inserted, until the role initials match ``(s?(ua)+)?``. The minimum-cost edit sequence is chosen, with
    ties broken by the ASCII order of the edit initials.

    The result has one row per ``conv_id`` and ``part``. Only conversations with more than ``part_rows`` turns are split
    into multiple parts, flagged by ``is_cut``. Their ``repaired`` turns and ``audit`` concatenate in part order, and
    their counts are additive. The counts cover the faults, missing turn numbers (``gaps``), ``illegal`` role
    transitions and the ``cost``.

    A null role or text is treated as empty, and texts may be of any length. Rows with a null id form one conversation.
    Repeated rows count as duplicates, other columns are ignored, and empty input produces empty output.
    """
    if costs.insert < 1 or min(costs) < 0 or part_rows < 2:
        raise ValueError(
            "no cost may be negative, inserting must cost something, and a part needs two rows"
        )
    weighted_df = turns_df.select(
        # Wrap the id in a struct to get a null-safe join key.
        struct(col("conv_id").cast("long").alias("conv_id")).alias("conversation"),
        col("turn").cast("long"),
        *(sanitise_text(name).alias(name) for name in ("role", "text")),
    ).withColumn("weight", 1 + div(octet_length("text"), _ROW_BYTES))
    sizes_df = weighted_df.groupBy("conversation").agg(F.sum("weight").alias("size"))
    oversized_lookup = Lookup(
        sizes_df.filter(col("size") > part_rows).select("conversation"),
        ["conversation"],
    )
    if not oversized_lookup.size:
        return _repair_parts(_group_as_single_part(weighted_df), costs, is_cut=False)
    regular_df, oversized_df = (
        oversized_lookup.attach_to(weighted_df, how)
        for how in ("left_anti", "left_semi")
    )
    repaired_df = _repair_parts(_group_as_single_part(regular_df), costs, is_cut=False)
    return repaired_df.union(
        materialize_as_table(
            _repair_parts(
                _split_into_parts(oversized_df, costs, part_rows), costs, is_cut=True
            )
        )
    )


def explode_repaired_turns(parts_df: DataFrame) -> DataFrame:
    """Explode repaired conversations into rows of ``conv_id``, ``turn``, ``role`` and ``text``, renumbered from 0.

    Inserted turns have empty text, and a conversation whose turns were all deleted produces no rows. Numbering
    continues across the parts of a split conversation without moving them into one partition. Empty input produces
    empty output.
    """
    unsplit_df = parts_df.filter("NOT is_cut").selectExpr(
        "conv_id", "0L AS first_turn", "repaired"
    )
    split_df = parts_df.filter("is_cut").selectExpr(
        "struct(conv_id) conversation", "part", "repaired", "size(repaired) turns"
    )
    numbered_df = with_row_numbers(split_df, ["conversation"], ["part"], "turns")
    with_offsets_df = unsplit_df.union(
        numbered_df.selectExpr("conversation.conv_id", "row_no - turns", "repaired")
    )
    return with_offsets_df.select("*", posexplode("repaired")).selectExpr(
        "conv_id", "first_turn + pos AS turn", "col.*"
    )


def repair_report(parts_df: DataFrame) -> DataFrame:
    """Return one row per repaired conversation with its counts, ``audit`` and ``repaired_sha256``.

    The digest covers the turns formatted as ``role:text`` and joined by newlines. It must be computed sequentially, so
    the parts of a split conversation are streamed in order through a single task, one in memory at a time.
    """
    lines = transform(
        "repaired", lambda turn: concat(turn["role"], lit(":"), turn["text"])
    )
    transcripts_df = parts_df.withColumn("transcript", array_join(lines, "\n"))
    unsplit_df = transcripts_df.filter("NOT is_cut").withColumn(
        "repaired_sha256", sha2("transcript", 256)
    )

    split_df = transcripts_df.filter("is_cut")
    audit = array_join(
        sort_array(collect_list(struct("part", "audit")))["audit"], ""
    ).alias("audit")
    totals_df = split_df.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS), audit
    )
    partitioned_df = split_df.select("conv_id", "part", "transcript").repartition(
        "conv_id"
    )
    sorted_df = partitioned_df.sortWithinPartitions("conv_id", "part")
    digests_df = sorted_df.mapInArrow(
        _hash_transcripts, "digested long, repaired_sha256 string"
    )
    joined_df = totals_df.join(
        digests_df, col("conv_id").eqNullSafe(col("digested"))
    ).drop("digested")
    return unsplit_df.select(*joined_df.columns).union(joined_df)


def _group_as_single_part(turns_df: DataFrame) -> DataFrame:
    """Group the turns of each conversation into a single part."""
    duplicate_window = Window.partitionBy("conversation", "role", "text").orderBy(
        "turn"
    )
    classified_df = turns_df.repartition("conversation").withColumn(
        "fault", _classify_fault(row_number().over(duplicate_window) > 1)
    )
    parts_df = classified_df.groupBy("conversation").agg(
        sort_array(collect_list(_turn_struct())).alias("turns")
    )
    null_turn = lit(None).cast("struct<turn: long, role: string>")
    boundary_cols = {"previous": null_turn, "entry": lit(START), "exit": lit(FINISHED)}
    return parts_df.withColumns({"part": lit(0).cast("long"), **boundary_cols})


def _split_into_parts(
    turns_df: DataFrame, costs: EditCosts, part_rows: int
) -> DataFrame:
    """Split conversations into parts, each with its preceding turn and the optimal repair's entry and exit states."""
    # Give duplicate rows unique ids so that any number of them can be spread across tasks.
    with_ids_df = materialize_as_table(
        turns_df.withColumn("copy", monotonically_increasing_id())
    )
    numbered_df = with_row_numbers(
        with_ids_df, ["conversation"], [*_TURN_SORT_COLUMNS, "copy"], "weight"
    )
    numbered_df = materialize_as_table(
        numbered_df.withColumn("words", concat(sha2("role", 256), sha2("text", 256)))
    )
    classified_df = with_group_aggregates(
        numbered_df, ["conversation", "words"], {"first": F.min("row_no")}
    ).withColumns(
        {
            "part": div(col("row_no") - 1, part_rows),
            "fault": _classify_fault(col("row_no") > col("first")),
        }
    )
    parts_df = materialize_as_table(
        classified_df.groupBy(*_PART_KEY).agg(
            sort_array(collect_list(_turn_struct())).alias("turns"),
            F.min(col("row_no") - col("weight")).alias("follows"),
            F.max("row_no").alias("reaches"),
            bool_or(col("row_no") == col("group_rows")).alias("is_last"),
        )
    )
    transitions = apply_row_udf(
        lambda signature: derivations.crossings(
            _moves_from_signature(signature, costs)
        ),
        _MOVES_TYPE,
        _encode_turn_signature(col("is_last")),
    )
    boundaries_df = _resolve_boundary_states(
        parts_df.select(*_PART_KEY, transitions.alias("moves")), part_rows
    )
    last_turn = element_at("turns", -1)
    previous_turn = struct(
        last_turn["turn"].alias("turn"), last_turn["role"].alias("role")
    ).alias("previous")
    previous_turns_df = parts_df.select(
        "conversation", col("reaches").alias("follows"), previous_turn
    )
    context_df = (
        parts_df.select(*_PART_KEY, "follows")
        .join(previous_turns_df, ["conversation", "follows"], "left")
        .join(boundaries_df, _PART_KEY)
    )
    return parts_df.select(*_PART_KEY, "turns").join(context_df, _PART_KEY)


def _resolve_boundary_states(parts_df: DataFrame, fan_in: int) -> DataFrame:
    """Return each part's ``entry`` and ``exit`` states on the minimum-cost path, given its transitions in ``moves``."""
    members = sort_array(
        collect_list(struct(col("part").alias("member"), "moves"))
    ).alias("members")
    groups_df = materialize_as_table(
        parts_df.groupBy("conversation", div("part", fan_in).alias("part")).agg(members)
    )
    if groups_df.filter("part > 0").isEmpty():
        with_states_df = groups_df.withColumns(
            {"entry": lit(START), "exit": lit(FINISHED)}
        )
    else:
        transitions = apply_row_udf(
            lambda member_transitions: derivations.crossings(
                _deserialise_moves(member_transitions)
            ),
            _MOVES_TYPE,
            col("members.moves"),
        )
        with_states_df = groups_df.join(
            _resolve_boundary_states(
                groups_df.select(*_PART_KEY, transitions.alias("moves")), fan_in
            ),
            _PART_KEY,
        )

    def find_best_transitions(group: dict) -> list[Transition]:
        path = derivations.find_min_cost_path(
            _deserialise_moves(group["moves"]), group["entry"], group["exit"]
        )
        return [transition for _, transition in path]

    best_transitions = apply_row_udf(
        find_best_transitions,
        _MOVES_TYPE,
        struct(col("members.moves").alias("moves"), "entry", "exit"),
    )
    paths_df = with_states_df.select(
        "conversation",
        col("members.member").alias("part"),
        best_transitions.alias("move"),
    )
    exploded_df = paths_df.select("conversation", inline(arrays_zip("part", "move")))
    return exploded_df.select(*_PART_KEY, "move.entry", "move.exit")


def _repair_parts(parts_df: DataFrame, costs: EditCosts, is_cut: bool) -> DataFrame:
    def build_plans(plan_keys: pa.StringArray) -> pa.Array:
        encoded = plan_keys.dictionary_encode()
        return pa.array(
            [
                _build_repair_plan(plan_key, costs)
                for plan_key in encoded.dictionary.to_pylist()
            ],
            _PLAN_TYPE,
        ).take(encoded.indices)

    def apply_edit(step: Column) -> Column:
        turn = get("turns", step["row"])
        role = coalesce(step["role"], turn["role"])
        text = coalesce(turn["text"], lit(""))
        return struct(role.alias("role"), text.alias("text"))

    def sum_over_adjacent_turns(
        field: str, metric_fn: Callable[[Column, Column], Column]
    ) -> Column:
        lagged_values = array_prepend(col("turns")[field], col("previous")[field])
        metrics = array_compact(zip_with(lagged_values, col("turns")[field], metric_fn))
        return aggregate(
            metrics, lit(0).cast("long"), lambda acc, x: acc + x.cast("long")
        )

    def is_illegal_transition(prev_role: Column, role: Column) -> Column:
        return ~concat(left(prev_role, lit(1)), left(role, lit(1))).isin(
            "su", "ua", "au"
        )

    plan_key = concat_ws(
        "", "entry", "exit", _encode_turn_signature(col("exit") == FINISHED)
    )
    return parts_df.withColumn(
        "plan", apply_batch_udf(build_plans, _PLAN_TYPE, plan_key)
    ).select(
        "conversation.conv_id",
        "part",
        lit(is_cut).alias("is_cut"),
        sum_over_adjacent_turns(
            "turn", lambda prev_turn, turn: greatest(turn - prev_turn - 1, lit(0))
        ).alias("gaps"),
        *(
            expr(
                f"bigint(size(filter(turns, turn -> turn.fault = '{fault}'))) AS {fault}"
            )
            for fault in FAULTS
        ),
        sum_over_adjacent_turns("role", is_illegal_transition).alias("illegal"),
        "plan.cost",
        "plan.audit",
        transform("plan.steps", apply_edit).alias("repaired"),
    )


def _classify_fault(is_duplicate: Column) -> Column:
    text = col("text")
    return (
        when(~text.rlike(f"[^{_WHITESPACE_CHARS}]"), BLANK)
        .when(is_duplicate, DUPLICATE)
        .when(~text.rlike(rf"[.!?][{_WHITESPACE_CHARS}]*+\z"), TRUNCATED)
    )


def _turn_struct() -> Column:
    """Build a struct that sorts in turn order, with the original before its duplicates."""
    return struct(
        *_TURN_SORT_COLUMNS,
        col("fault").eqNullSafe(DUPLICATE).alias("is_copy"),
        "fault",
    )


def _encode_turn_signature(is_last: Column) -> Column:
    """Encode ``turns`` as a string of role and fault initials, with a trailing ``.`` for the last part."""

    def encode_initials(turn: Column) -> Column:
        return concat(
            *(rpad(coalesce(turn[name], lit("")), 1, " ") for name in ("role", "fault"))
        )

    return concat(
        array_join(transform("turns", encode_initials), ""),
        when(is_last, ".").otherwise(""),
    )


def _moves_from_signature(signature: str, costs: EditCosts) -> list[list[Transition]]:
    faults_by_initial = {fault[0]: fault for fault in FAULTS}
    turn_codes = list(zip(signature[::2], signature[1::2]))
    transitions = {
        (role, fault): derivations.turn_transitions(
            role, faults_by_initial.get(fault), costs
        )
        for role, fault in set(turn_codes)
    }
    return [transitions[code] for code in turn_codes] + [
        derivations.final_transitions(costs)
    ] * (len(signature) % 2)


def _deserialise_moves(serialised: list[list[dict]]) -> list[list[Transition]]:
    return [
        [Transition(**transition) for transition in transitions]
        for transitions in serialised
    ]


def _build_repair_plan(plan_key: str, costs: EditCosts) -> tuple:
    """Return a part's cost, audit string and steps. Each step has a turn's source ``row`` and any new ``role``."""
    path = derivations.find_min_cost_path(
        _moves_from_signature(plan_key[2:], costs), int(plan_key[0]), int(plan_key[1])
    )
    steps = [
        {
            "row": None if transition.letter == derivations.INSERT else position,
            "role": (
                None
                if transition.letter == derivations.KEEP
                else derivations.EXPECTED_TRANSITIONS[transition.entry][0]
            ),
        }
        for position, transition in path
        if transition.letter != derivations.DELETE
    ]
    return (
        sum(transition.cost for _, transition in path),
        "".join(transition.letter for _, transition in path),
        steps,
    )


def _hash_transcripts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        digest = hashlib.sha256()
        for index, transcript in enumerate(
            filter(None, map(itemgetter("transcript"), parts))
        ):
            digest.update(b"\n" * (index > 0) + transcript.encode())
        yield pa.record_batch(
            {
                "digested": pa.array([conv_id], pa.int64()),
                "repaired_sha256": [digest.hexdigest()],
            }
        )
