"""Reference implementation of conversation repair for tests, using exhaustive search over edit sequences."""

from __future__ import annotations

import hashlib
import re
from functools import cache
from itertools import pairwise

WHITESPACE = " \t\n\v\f\r"


def reference_report(rows: list[tuple]) -> tuple:
    """Compute the expected report row for one conversation from its ``(turn, role, text)`` rows."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    faults = []
    for index, (_, role, text) in enumerate(rows):
        is_duplicate = (role, text) in [row[1:] for row in rows[:index]]
        last_char = text.rstrip(WHITESPACE)[-1:]
        faults.append(
            "blank"
            if not last_char
            else (
                "duplicate"
                if is_duplicate
                else None if last_char in ".!?" else "truncated"
            )
        )

    @cache
    def find_min_cost_repair(index: int, role_prefix: str) -> tuple[float, str, tuple]:
        """Return the cheapest repair from ``index`` on. Repeated "ua" pairs collapse, as they don't affect what may follow."""
        if not re.fullmatch("s?(ua)*u?", role_prefix):
            return float("inf"), "", ()
        candidates = []
        for inserted_roles in (
            (),
            ("user",),
            ("assistant",),
            ("user", "assistant"),
            ("assistant", "user"),
        ):
            next_prefix = role_prefix + "".join(role[0] for role in inserted_roles)
            lines = tuple(f"{role}:" for role in inserted_roles)
            if index == len(rows):
                cost = (
                    5 * len(lines)
                    if re.fullmatch("(s?(ua)+)?", next_prefix)
                    else float("inf")
                )
                candidates.append((cost, "I" * len(lines), lines))
                continue
            _, role, text = rows[index]
            truncation_penalty = 5 * (faults[index] == "truncated")
            edits = [(2, "D", None)]
            if faults[index] not in ("blank", "duplicate"):
                edits += [
                    (truncation_penalty, "K", role),
                    (1 + truncation_penalty, "R", "user"),
                    (1 + truncation_penalty, "R", "assistant"),
                ]
            for edit_cost, edit_code, new_role in edits:
                kept_lines = () if new_role is None else (f"{new_role}:{text}",)
                cost, audit, remaining_lines = find_min_cost_repair(
                    index + 1,
                    (next_prefix + "".join(line[0] for line in kept_lines)).replace(
                        "uaua", "ua"
                    ),
                )
                candidates.append(
                    (
                        5 * len(lines) + edit_cost + cost,
                        "I" * len(lines) + edit_code + audit,
                        lines + kept_lines + remaining_lines,
                    )
                )
        return min(candidates)

    cost, audit, lines = find_min_cost_repair(0, "")
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            prev_row[1][:1] + next_row[1][:1] not in ("su", "ua", "au")
            for prev_row, next_row in pairwise(rows)
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )
