"""Detect benchmark items in a corpus, including copies with changed numbers, names or units.

Each text is converted to a template that replaces these tokens with typed placeholders (slots).
Sliding windows over the document and benchmark templates are joined by hash. Windows that match an
item at the same offset form an alignment, which counts only if its slots are consistent: each item
value maps to a single replacement, and distinct names stay distinct.

Name detection relies on capitalization, which a copy may not preserve, so every text is windowed
twice, with and without placeholders. All steps use built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalink.llm.frames import salted_join, document_ref, stored, text_or_empty
from natalink.runtime.scratch import release_materialized

NUMBER, NAME, UNIT = SLOTS = "<number>", "<name>", "<unit>"

# English words for numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, temperature and currency. Plurals ending in "s" also match.
UNIT_WORDS = """
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch
    inches foot feet ft yard mile mph kph mg g kg milligram gram kilogram ton tonne ounce oz pound
    lb ml l milliliter liter millilitre litre cup pint quart gallon second sec minute min hour hr h
    day week month year degree celsius fahrenheit ° percent % cent dollar euro yen rupee $ € £ ¥ ₹
""".split()
# Pronouns that may change when a name is replaced.
PRONOUNS = "he she him her his hers himself herself".split()
# Common English sentence starters, which are not treated as names when capitalized.
OPENING_WORDS = """
    a after all an and are as at before but by calculate can did do does each every find for from
    given how i if in is it let of on since so solve suppose that the then there these they this to
    we what when where which while who why with you
""".split()

_TOKEN = r"[\p{L}\p{M}]++|\p{N}++(?:[.,]\p{N}++)*+|[\p{Sc}%°]"
# Maximum rows (two longs each) in the broadcast Bloom filter, regardless of benchmark size.
SIEVE_CELLS = 1 << 21


@dataclass(frozen=True)
class MatchSettings:
    """Match thresholds. An item is leaked if ``min_tokens`` tokens match, or all if it has fewer.

    Windows with fewer than ``min_literals`` non-placeholder tokens are ignored as too generic.
    """

    window: int = 8
    min_tokens: int = 13
    min_literals: int = 4


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Return one row per (document, benchmark item) pair that shares a token window.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Items are deduplicated by text,
    keeping the smallest id, so that duplicates on both sides do not cause a join explosion.

    ``coverage`` is the fraction of the item's tokens in consistent alignments. ``changed_slots`` is
    the maximum number of values replaced in a consistent alignment, and ``slot_conflicts`` is the
    maximum number of inconsistent replacements in a rejected one. ``leaked`` indicates whether the
    pair meets the match threshold.
    """
    matches = _find_matches(docs, benchmark, key, text, settings)
    return matches.select(F.col("ref.id").alias(key), *matches.drop("ref").columns)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Return ``key``, a ``contaminated`` flag and match details for each input row.

    ``n_items`` counts the leaked items with distinct texts. ``item_id``, ``coverage`` and
    ``changed_slots`` describe the item with the highest coverage, with ties broken by smallest id,
    and are null for a clean document.

    The full text is searched, ignoring punctuation and whitespace. Null and empty documents are
    clean. Items that are null, empty or shorter than ``min_literals`` tokens never match. Rows with
    null or duplicate keys are evaluated on their own text. Other columns are ignored. Empty input
    returns no rows, and an empty benchmark leaves every document clean.
    """
    match_rank = F.struct(
        (-F.col("coverage")).alias("rank"), "item_id", "coverage", "changed_slots"
    )
    leaks = _find_matches(docs, benchmark, key, text, settings).filter("leaked")
    leaks = leaks.groupBy("ref").agg(
        F.count("*").alias("n_items"), F.min(match_rank).alias("best")
    )
    return (
        docs.select(document_ref(key, text).alias("ref"))
        .join(leaks, "ref", "left")
        .select(
            F.col("ref.id").alias(key),
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "best.item_id",
            "best.coverage",
            "best.changed_slots",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Drop the rows flagged by :func:`flag_contaminated`, preserving all columns."""
    leaks = _find_matches(docs, benchmark, key, text, settings).filter("leaked")
    packed_df = docs.select(
        F.struct("*").alias("row"), document_ref(key, text).alias("ref")
    )
    return packed_df.join(leaks.select("ref"), "ref", "left_anti").select("row.*")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, key: str, text: str, settings: MatchSettings
) -> DataFrame:
    patterns = stored(
        _build_benchmark_windows(benchmark, settings), "benchmark-windows"
    )
    # Safe to collect: at most two shapes for each width up to settings.window.
    shapes = patterns.select("templated", "width").distinct().collect()
    windows = _hash_windows(
        _explode_window_shapes(_tokenize(docs, key, text), shapes), settings.window
    )
    candidates = _apply_bloom_filter(windows, patterns).select(
        "ref", "start", "hash", _slice_window_tokens("words", "values")
    )
    candidates = stored(candidates, "suspect-windows")
    alignments = _aggregate_alignments(
        salted_join(candidates, patterns, ["hash"], "ref")
    )
    matches = stored(_score_alignments(alignments, settings), "benchmark-matches")
    release_materialized(patterns, candidates)
    return matches


def _tokenize(df: DataFrame, key: str, text: str) -> DataFrame:
    """Return each text's ``ref``, lowercase ``words`` and token-aligned ``template``."""
    units = [*UNIT_WORDS, *(f"{unit}s" for unit in UNIT_WORDS)]

    def to_template_token(token: Column, word: Column) -> Column:
        return (
            F.when(F.ascii(word).between(ord("0"), ord("9")), NUMBER)
            .when(word.isin(NUMBER_WORDS), NUMBER)
            .when(word.isin(units), UNIT)
            .when(word.isin(PRONOUNS), PRONOUNS[0])
            .when((token != word) & ~word.isin(OPENING_WORDS), NAME)
            .otherwise(word)
        )

    tokens = F.regexp_extract_all(text_or_empty(text), F.lit(_TOKEN), 0)
    return (
        df.select(document_ref(key, text).alias("ref"), tokens.alias("tokens"))
        .withColumn("words", F.transform("tokens", lambda token: F.lower(token)))
        .select(
            "ref",
            "words",
            F.zip_with("tokens", "words", to_template_token).alias("template"),
        )
    )


def _explode_window_shapes(
    texts: DataFrame, shapes: Sequence[tuple[bool, int]]
) -> DataFrame:
    shape_array = F.array(
        *(F.struct(F.lit(templated), F.lit(width)) for templated, width in shapes)
    )
    return texts.select(
        "*", F.inline(shape_array.cast("array<struct<templated: boolean, width: int>>"))
    )


def _hash_windows(texts: DataFrame, max_width: int) -> DataFrame:
    """Return one row per sliding window of ``width`` tokens, with its ``start`` and ``hash``."""
    tokens = F.expr("IF(templated, template, words)")
    start, width = F.col("start"), F.col("width")
    window_tokens = [
        F.when(offset < width, F.get(tokens, start + offset))
        for offset in range(max_width)
    ]
    starts = F.expr("IF(size(words) >= width, sequence(0, size(words) - width), NULL)")
    windows = texts.withColumn("start", F.explode(starts))
    return windows.withColumn("hash", F.xxhash64("templated", *window_tokens))


def _slice_window_tokens(tokens_col: str, name: str) -> Column:
    return F.expr(
        f"IF(templated, slice({tokens_col}, start + 1, width), array())"
    ).alias(name)


def _build_benchmark_windows(
    benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    distinct_items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    items = _tokenize(distinct_items, "item_id", "text")
    items = items.withColumn("width", F.least(F.size("words"), F.lit(settings.window)))
    items = items.withColumn("templated", F.explode(F.lit([False, True])))
    windows = _hash_windows(items, settings.window).select(
        "hash",
        "templated",
        "width",
        F.col("ref").alias("item"),
        F.size("words").alias("item_tokens"),
        F.col("start").alias("item_start"),
        _slice_window_tokens("template", "kinds"),
        _slice_window_tokens("words", "originals"),
    )
    literal_count = F.col("width") - F.size(
        F.filter("kinds", lambda kind: kind.isin(*SLOTS))
    )
    return windows.filter(literal_count >= max(settings.min_literals, 1))


def _apply_bloom_filter(windows: DataFrame, patterns: DataFrame) -> DataFrame:
    """Drop most non-matching windows before the shuffle, using a broadcast Bloom filter table."""
    bucket = F.expr(f"hash & {SIEVE_CELLS - 1}")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(hash >> {shift} & 63))" for shift in (32, 40, 48)
        )
    )
    bloom_filter = patterns.groupBy(bucket.alias("cell")).agg(
        F.bit_or(bitmask).alias("bits")
    )
    might_match = (bucket == F.col("cell")) & (
        F.col("bits").bitwiseAND(bitmask) == bitmask
    )
    return windows.join(F.broadcast(bloom_filter), might_match)


def _aggregate_alignments(window_matches: DataFrame) -> DataFrame:
    """Aggregate matched positions (``places``) and slot replacements by document, item and offset.

    The collected arrays are bounded by the length of the item.
    """
    slots = F.filter(
        F.arrays_zip("kinds", "originals", "values"), lambda s: s.kinds.isin(*SLOTS)
    )
    positions = F.expr("sequence(item_start, item_start + width - 1)")
    offset = F.col("start") - F.col("item_start")
    alignments = window_matches.groupBy(
        "ref", "item", "item_tokens", "templated", offset
    ).agg(
        _collect_distinct_elements(positions).alias("places"),
        _collect_distinct_elements(F.transform(slots, _slot_replacement)).alias(
            "slots"
        ),
    )
    slots = F.col("slots")
    name_slots = F.filter("slots", lambda slot: slot.kind == NAME)
    value_conflicts = F.size(slots) - F.size(F.array_distinct(slots.old))
    name_collisions = F.size(name_slots) - F.size(F.array_distinct(name_slots.new))
    change_count = F.size(F.filter(slots, lambda slot: slot.old != slot.new))
    return alignments.withColumns(
        {"conflicts": value_conflicts + name_collisions, "changes": change_count}
    )


def _slot_replacement(slot: Column) -> Column:
    def singularize_unit(word: Column) -> Column:
        return F.when(
            slot["kinds"] == UNIT, F.regexp_replace(word, "s$", "")
        ).otherwise(word)

    old = singularize_unit(slot["originals"])
    new = singularize_unit(slot["values"])
    return F.struct(slot["kinds"].alias("kind"), old.alias("old"), new.alias("new"))


def _score_alignments(alignments: DataFrame, settings: MatchSettings) -> DataFrame:
    is_consistent = F.col("conflicts") == 0
    pairs = alignments.groupBy("ref", "item", "item_tokens").agg(
        F.size(
            _collect_distinct_elements(F.when(is_consistent, F.col("places")))
        ).alias("matched"),
        F.max(F.when(is_consistent, F.col("changes")).otherwise(0)).alias(
            "changed_slots"
        ),
        F.max("conflicts").alias("slot_conflicts"),
    )
    return pairs.select(
        "ref",
        F.col("item.id").alias("item_id"),
        F.expr("matched / item_tokens").alias("coverage"),
        "changed_slots",
        "slot_conflicts",
        F.expr(f"matched >= least(item_tokens, {settings.min_tokens})").alias("leaked"),
    )


def _collect_distinct_elements(array_col: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(array_col)))
