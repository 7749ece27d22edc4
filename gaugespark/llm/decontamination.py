"""Benchmark contamination detection with built-in Spark functions, robust to changed numbers, names and units.

Items and documents are converted to templates, in which each number, name and unit is a typed placeholder. Sliding
word windows are hashed and joined, both verbatim and as templates. Where a document span aligns with an item, the
placeholder substitutions must be consistent: a name that recurs in the item must recur in the document.

Items with the same template are searched as a group, and text shared by many items, such as an instruction, is indexed
only once. Each document window therefore joins to at most a few index rows, however large or repetitive the benchmark.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    arrays_zip,
    bit_or,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gaugespark.llm.corpus import bind_once, sanitise_text, exclude_documents
from gaugespark.reporting import write_report
from gaugespark.scaling.joins import Lookup, with_group_aggregates
from gaugespark.scaling.lineage import materialize_as_table

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Numbers written as words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, money and proportion.
UNITS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers kilometre
    kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph
    $ € £ ¥ cent cents dollar dollars euro euros yen
    % percent degree degrees
""".split()

# Scripts written without spaces: Thai to Myanmar, Khmer, Chinese and Japanese. Each letter is tokenised as a word.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u109F\u1780-\u17FF\u2E80-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}"
_WORD_PATTERN = rf"[a-zA-Z[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPT_RANGES}]]]++|[0-9]++(?:[.,][0-9]++)*+|[$€£¥%]|\p{{L}}\p{{M}}*+"

# The bitmap prefilter applied before a shuffle join has at most 2 ** 20 rows of 64 bits.
_PREFILTER_BITS = 20


@dataclass(frozen=True)
class MatchThresholds:
    """Thresholds for deciding that a document contains a benchmark item.

    A verbatim match needs ``verbatim_words`` of the item's words, or all words of a shorter item, in windows that match
    verbatim. A template match needs the same number of words, and at least the fraction ``coverage``, in windows whose
    templates match with consistent substitutions. A template window counts only if at least ``fixed_words`` of its
    words are not placeholders. An item shorter than ``window_words`` forms a single window, however short it is.

    Windows shared by more than ``common_items`` items do not identify an item, so they are excluded from its word count
    unless it has no rarer windows. On their own they count as contamination only once they cover ``passage_words``
    words, so a shared reading passage is flagged but a shared instruction is not.
    """

    window_words: int = 8
    fixed_words: int = 4
    verbatim_words: int = 13
    coverage: float = 0.6
    common_items: int = 8
    passage_words: int = 50


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Return one row per ``doc_id`` and benchmark item (``item_id``, ``text``) that have a window in common.

    ``verbatim_words`` counts the item's words that match verbatim, ignoring case and punctuation. ``coverage`` is the
    fraction that match either verbatim or as a consistent template, and ``contaminated`` says whether the thresholds
    are met. Items with identical words, a shared template or a shared passage are reported under their lowest id.

    Null and empty documents match nothing, texts may be of any length, duplicate rows count once, documents with a
    null id are skipped, and other columns are ignored. Items with no words or numbers cannot be searched; they are
    written to the ``items_not_searched`` report.
    """
    items = materialize_as_table(
        benchmark.select("item_id", inline(_canonicalise_text()))
    )
    if not (empty_items := items.filter("size(words) = 0").select("item_id")).isEmpty():
        write_report(empty_items, "items_not_searched")
    index = Lookup(
        _build_window_index(items.filter("size(words) > 0"), thresholds), ["window"]
    )
    widths = sorted(
        row.width for row in index.rows.select("width").distinct().collect()
    ) or [thresholds.window_words]
    tokenised_docs = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", inline(_canonicalise_text())
    )
    windows = _hash_windows(
        tokenised_docs.withColumn("width", explode(lit(widths))), widths
    ).select(
        "doc_id",
        "window",
        "at",
        F.slice("words", col("at") + 1, col("width")).alias("found"),
    )
    hits = index.attach_to(
        windows if index.is_small else _prefilter_windows(windows, index.rows)
    )

    substitutions = F.filter(
        arrays_zip("kinds", "asked", "found"),
        lambda slot: slot["kinds"] != slot["asked"],
    )
    group_keys = ["doc_id", "item_id", "item_key", "own_words", "enough"]
    is_own = col("is_own")
    alignments = hits.groupBy(*group_keys, is_own, col("at") - col("item_at")).agg(
        _collect_distinct_elements(_window_positions()).alias("matched"),
        _collect_distinct_elements(
            when(col("found") == col("asked"), _window_positions())
        ).alias("verbatim"),
        _collect_distinct_elements(substitutions).alias("fillings"),
    )
    valid_positions = when(
        _is_consistent_substitution(col("fillings")), col("matched")
    ).otherwise(col("verbatim"))
    totals = alignments.groupBy(*group_keys).agg(
        size(_collect_distinct_elements(when(is_own, col("verbatim")))).alias(
            "verbatim_words"
        ),
        size(_collect_distinct_elements(when(is_own, valid_positions))).alias(
            "matched_words"
        ),
        size(_collect_distinct_elements(when(~is_own, col("verbatim")))).alias(
            "common_words"
        ),
    )
    min_words = col("enough")
    coverage = col("matched_words") / col("own_words")
    is_template_match = (col("matched_words") >= min_words) & (
        coverage >= thresholds.coverage
    )
    is_contaminated = (
        (col("verbatim_words") >= min_words)
        | is_template_match
        | (col("common_words") >= thresholds.passage_words)
    )
    scored = totals.withColumns({"coverage": coverage, "contaminated": is_contaminated})
    return scored.select(
        "doc_id", "item_id", "verbatim_words", "coverage", "contaminated"
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Return each input row's ``doc_id``, a ``contaminated`` flag and the number of matching items (``n_items``).

    ``item_id`` and ``coverage`` describe the item with the highest coverage; ties go to the most verbatim words, then
    the lowest id. They are null and 0 for a clean document. A document is always clean if it has no id or text, or if
    the benchmark is empty. Empty input gives an empty result.
    """
    matches = find_benchmark_matches(docs, benchmark, thresholds).filter("contaminated")
    summary = matches.groupBy("doc_id").agg(
        count("*").alias("n_items"),
        F.min(struct(-col("coverage"), -col("verbatim_words"), "item_id"))[
            "item_id"
        ].alias("item_id"),
        F.max("coverage").alias("coverage"),
    )
    flagged = (
        docs.select("doc_id")
        .join(summary, "doc_id", "left")
        .fillna(0, ["n_items", "coverage"])
    )
    return flagged.select(
        "doc_id",
        (col("n_items") > 0).alias("contaminated"),
        "n_items",
        "item_id",
        "coverage",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`flag_contamination` considers clean, keeping all columns."""
    matches = find_benchmark_matches(docs, benchmark, thresholds).filter("contaminated")
    return exclude_documents(docs, matches.select("doc_id").distinct())


def _canonicalise_text() -> Column:
    """Tokenise the text into a one-struct array of lower-cased ``words`` and a ``template`` of the same length."""

    def to_template_token(raw_word: Column, word: Column) -> Column:
        return (
            when(
                F.ascii(word).between(ord("0"), ord("9")) | word.isin(NUMBER_WORDS),
                NUMBER,
            )
            .when(word.isin(UNITS), UNIT)
            .when((raw_word != word) & raw_word.rlike(r"^\p{Lu}.*\p{Ll}"), NAME)
            .otherwise(word)
        )

    def build_words_and_template(raw_words: Column) -> Column:
        return transform(
            array(transform(raw_words, lambda word: lower(word))),
            lambda words: struct(
                words.alias("words"),
                zip_with(raw_words, words, to_template_token).alias("template"),
            ),
        )

    return bind_once(
        regexp_extract_all(sanitise_text(), lit(_WORD_PATTERN), 0),
        build_words_and_template,
    )


def _hash_windows(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode to one row per ``view`` (words or template) and offset ``at``; ``window`` hashes ``width`` words."""
    views = texts.filter(size("words") >= col("width")).withColumn(
        "view", explode(array("words", "template"))
    )
    positions = views.withColumn(
        "at", explode(sequence(lit(0), size("view") - col("width")))
    )
    tokens = [
        when(col("width") > offset, col("view")[col("at") + offset])
        for offset in range(max(widths))
    ]
    return positions.withColumn("window", xxhash64(*tokens))


def _build_window_index(items: DataFrame, thresholds: MatchThresholds) -> DataFrame:
    """Build the index of item windows. A window too common to identify an item is kept only for its first item.

    Each row carries its item's count of distinctive words (``own_words``) and how many must match (``enough``).
    """
    aggregates = {"holders": count("*"), "first_key": _first_item_key()}
    with_counts = with_group_aggregates(
        materialize_as_table(_extract_item_windows(items, thresholds)),
        ["window"],
        aggregates,
    )
    is_verbatim = col("as_written")
    item_count = col("holders")
    by_item = Window.partitionBy("item_key")
    min_item_count = F.min(when(is_verbatim, item_count)).over(by_item)
    classified = with_counts.withColumn(
        "is_own",
        (item_count <= thresholds.common_items)
        | is_verbatim & (item_count <= 2 * min_item_count),
    )

    def count_newly_covered_words(condition: Column) -> Column:
        start = when(condition, col("item_at"))
        preceding_rows = by_item.orderBy("item_at", "window").rowsBetween(
            Window.unboundedPreceding, -1
        )
        return when(
            condition, least(start - F.max(start).over(preceding_rows), "width")
        )

    word_counts = {
        "own_words": count_newly_covered_words(col("is_own")),
        "enough": count_newly_covered_words(col("is_own") & is_verbatim),
    }
    with_totals = classified.withColumns(word_counts).withColumns(
        {name: F.sum(name).over(by_item) for name in word_counts}
    )
    capped = with_totals.withColumn(
        "enough", least("enough", lit(thresholds.verbatim_words))
    )
    return capped.filter("is_own OR as_written AND item_key = first_key").drop(
        "as_written", *aggregates
    )


def _extract_item_windows(items: DataFrame, thresholds: MatchThresholds) -> DataFrame:
    """Return each item's distinct windows at their first offset, with words (``asked``) and template (``kinds``).

    Among items that share a template and repeat values in the same slots, only the first gets template windows.
    """
    slot_pattern = zip_with(
        "words",
        "template",
        lambda word, kind: when(word != kind, array_position("words", word)),
    )
    deduplicated = items.groupBy("words", "template").agg(
        F.min("item_id").alias("item_id")
    )
    keyed = deduplicated.withColumns(
        {
            "item_key": xxhash64("words", "template"),
            "family": xxhash64("template", slot_pattern),
        }
    )
    with_first_key = with_group_aggregates(
        keyed, ["family"], {"first_key": _first_item_key()}
    )
    with_width = with_first_key.withColumn(
        "width", least(size("words"), lit(thresholds.window_words))
    )

    def slice_window(name: str) -> Column:
        return F.slice(name, col("at") + 1, col("width"))

    is_verbatim = slice_window("view") == slice_window("words")
    num_fixed_words = size(
        F.filter(slice_window("view"), lambda word: ~word.isin(NUMBER, NAME, UNIT))
    )
    is_indexable = is_verbatim | (num_fixed_words >= thresholds.fixed_words) & (
        col("item_key") == col("first_key")
    )
    window_fields = (
        col("at").alias("item_at"),
        slice_window("words").alias("asked"),
        slice_window("template").alias("kinds"),
    )
    indexable_windows = _hash_windows(with_width, [thresholds.window_words]).filter(
        is_indexable
    )
    grouped = indexable_windows.groupBy(
        "window", "width", "item_id", "item_key", is_verbatim.alias("as_written")
    )
    return (
        grouped.agg(F.min(struct(*window_fields)).alias("first"))
        .select("*", "first.*")
        .drop("first")
    )


def _first_item_key() -> Column:
    return F.min(struct("item_id", "item_key"))["item_key"]


def _window_positions() -> Column:
    return sequence("item_at", col("item_at") + col("width") - 1)


def _prefilter_windows(windows: DataFrame, index_rows: DataFrame) -> DataFrame:
    """Drop most non-matching windows with a fixed-size bitmap. Used when the benchmark is too large to broadcast."""
    bucket = shiftrightunsigned("window", 64 - _PREFILTER_BITS).alias("cell")
    bit_mask = expr("shiftleft(1L, CAST(window & 63 AS INT))")
    bitmap = index_rows.groupBy(bucket).agg(bit_or(bit_mask).alias("bits"))
    candidates = (
        windows.select("*", bucket)
        .join(broadcast(bitmap), "cell")
        .filter(col("bits").bitwiseAND(bit_mask) != 0)
    )
    return materialize_as_table(candidates.select(*windows.columns))


def _collect_distinct_elements(arrays: Column) -> Column:
    """Aggregate a group's arrays into their distinct elements. The result size is bounded by one item's length."""
    return array_distinct(flatten(collect_set(arrays)))


def _is_consistent_substitution(substitutions: Column) -> Column:
    """Check that each item value maps to one document value, and that different names map to different values."""

    def has_unique_values(slots: Column, field: str) -> Column:
        return size(array_distinct(slots[field])) == size(slots)

    names = F.filter(substitutions, lambda slot: slot["kinds"] == NAME)
    return has_unique_values(substitutions, "asked") & has_unique_values(names, "found")
