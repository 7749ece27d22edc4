"""Matching URLs against allow/block rules, from short lists up to millions of rules.

A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest match takes
precedence, with ties going to a block rule and then to the longer host. A short rule list compiles to one expression.
A large blocklist is applied with two equi-joins, so a URL is never paired with a non-matching rule, no matter how many
rules and URLs share a host.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    collect_set,
    concat,
    explode,
    expr,
    least,
    length,
    lit,
    max_by,
    regexp_count,
    sequence,
    struct,
    transform,
    translate,
    when,
)

from gaugespark.llm.corpus import sanitise_text
from gaugespark.scaling.joins import Lookup, join_lookup

ALLOW, BLOCK = "allow", "block"

_PLACE = ["host", "path"]
_RULE = ["rule_host", "rule_path"]


class Rule(NamedTuple):
    """A verdict for URLs on ``host`` (lowercase) or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


class RuleTable:
    """A rule set of any size, built from a DataFrame with ``verdict``, ``host`` and ``path`` columns.

    ASCII letters in hosts are lowercased, and a null path matches the whole host. Rows with a null verdict or host are
    ignored, as are extra columns. Conflicting verdicts resolve to block, and an empty table matches nothing.
    """

    def __init__(self, rules: DataFrame) -> None:
        host = translate("host", ascii_uppercase, ascii_lowercase)
        normalized = (
            rules.select(host, sanitise_text("path"), "verdict")
            .toDF(*_RULE, "verdict")
            .dropna()
        )
        _validate_verdicts(
            [
                row.verdict
                for row in normalized.filter(~col("verdict").isin(ALLOW, BLOCK)).take(1)
            ]
        )
        self._rules = Lookup(
            normalized.groupBy(*_RULE).agg(
                bool_or(col("verdict") == BLOCK).alias("blocks")
            ),
            _RULE,
        )
        path_lengths = collect_set(length("rule_path")).alias("lengths")
        self._hosts = Lookup(
            self._rules.rows.groupBy("rule_host").agg(path_lengths), ["rule_host"]
        )
        self._most_labels = (
            self._hosts.rows.agg(F.max(_count_host_labels("rule_host"))).first()[0] or 1
        )

    def fitting(self, urls: DataFrame) -> DataFrame:
        """Join each row's ``host`` and ``path`` to every matching rule: ``rule_host``, ``rule_path`` and ``blocks``.

        Host suffixes are joined first. Each matched suffix provides the path prefix lengths that need to be checked.
        """
        label_counts = sequence(
            lit(1), least(_count_host_labels("host"), lit(self._most_labels))
        )
        host_suffixes = transform(
            label_counts,
            lambda count: call_function("substring_index", "host", lit("."), -count),
        )
        host_matches = self._hosts.attach_to(
            urls.select(*_PLACE, explode(host_suffixes).alias("rule_host"))
        )
        path_prefixes = expr(
            "transform(filter(lengths, size -> size <= length(path)), size -> left(path, size))"
        )
        return self._rules.attach_to(
            host_matches.select(
                *_PLACE, "rule_host", explode(path_prefixes).alias("rule_path")
            )
        )


def with_matching_rule(urls: DataFrame, rules: Sequence[Rule] | RuleTable) -> DataFrame:
    """Add a ``rule`` struct with the ``name`` and ``verdict`` of the best match for ``host`` and ``path``, or null."""
    if not isinstance(rules, RuleTable):
        return urls.withColumn("rule", _longest_matching_rule(rules))
    name = concat(*_RULE)
    rule_struct = struct(
        name.alias("name"), when(col("blocks"), BLOCK).otherwise(ALLOW).alias("verdict")
    )
    best_match = max_by(
        rule_struct, struct(length(name), "blocks", length("rule_host"))
    )
    return join_lookup(
        urls,
        rules.fitting(urls).groupBy(*_PLACE).agg(best_match.alias("rule")),
        _PLACE,
        "left",
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    _validate_verdicts([rule.verdict for rule in rules])
    ranked = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != BLOCK,
            -len(rule.host),
        ),
    )
    host, path = col("host"), col("path")
    case_expr = when(
        lit(False), lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in ranked:
        rule_struct = struct(
            lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias("verdict")
        )
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        case_expr = case_expr.when(is_match, rule_struct)
    return case_expr


def _validate_verdicts(verdicts: Collection[str]) -> None:
    if unknown := set(verdicts) - {ALLOW, BLOCK}:
        raise ValueError(f"a rule says {ALLOW} or {BLOCK}, not {sorted(unknown)}")


def _count_host_labels(host: str) -> Column:
    return regexp_count(host, lit(r"\.")) + 1
