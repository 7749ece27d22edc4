"""Features extracted from the URL string alone, as column expressions over ``url``, ``host`` and ``path``."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract,
    sequence,
    sort_array,
    split,
    substring_index,
    transform,
    translate,
)

from gaugespark.llm.corpus import bind_once, sanitise_text

_URL_PARTS_PATTERN = r"://([^/?#]*+)([^?#]*+)(?:\?([^#]*+))?"


def url_parts() -> dict[str, Column]:
    """Parse ``host``, ``path`` and ``query`` from the text after the first ``://`` in ``url``.

    All three are empty if there is no ``://``. The host retains any user info and port, and only its ASCII letters
    are lowercased.
    """
    host, path, query = (
        regexp_extract(sanitise_text("url"), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    return {
        "host": translate(host, ascii_uppercase, ascii_lowercase),
        "path": path,
        "query": query,
    }


def lexical_features() -> dict[str, Column]:
    """Return length, depth, digit ratio, entropy and parameter count features. They are never null."""
    url = sanitise_text("url")
    host = col("host")
    path = col("path")
    query = col("query")
    return {
        "url_length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": regexp_count(host, lit("[^.]+")),
        "path_depth": regexp_count(path, lit("[^/]+")),
        "host_hyphens": regexp_count(host, lit("-")),
        "parameters": regexp_count(query, lit("[^&;]+")),
        "digit_ratio": _digit_ratio(url),
        "host_digit_ratio": _digit_ratio(host),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
    }


def suffix_features() -> dict[str, Column]:
    """Return the features to target-encode by block rate: domain suffixes, file extension and top-level directory."""
    return {
        "last_label": substring_index("host", ".", -1),
        "last_two_labels": substring_index("host", ".", -2),
        "last_three_labels": substring_index("host", ".", -3),
        "file_suffix": lower(regexp_extract("path", r"\.([^./]*+)\z", 1)),
        "top_folder": regexp_extract("path", r"\A/([^/]*+)/", 1),
    }


def _digit_ratio(text: Column) -> Column:
    return regexp_count(text, lit("[0-9]")) / greatest(length(text), lit(1))


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character.

    Character counts are the run lengths of the sorted characters, which avoids quadratic time on long strings.
    """

    def entropy_from_sorted(chars: Column) -> Column:
        size = F.size(chars)
        indices = sequence(lit(0), size)
        boundaries = F.filter(
            indices, lambda i: ~get(chars, i).eqNullSafe(get(chars, i - 1))
        )
        run_lengths = bind_once(
            boundaries,
            lambda bounds: transform(
                F.slice(bounds, 2, size), lambda end, i: end - bounds[i]
            ),
        )
        return aggregate(
            run_lengths,
            lit(0.0),
            lambda acc, count: acc - count / size * log2(count / size),
        )

    return bind_once(sort_array(split(text, "")), entropy_from_sorted)
