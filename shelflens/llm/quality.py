"""Quality rules whose limits adapt to each language and source, in built-in functions only.

Long words are normal in German and symbols are normal in a forum on programming, so no one cutoff suits a corpus.
Each signal is instead summarised in a quantile sketch per language and source, and a document is rejected if it lies
far outside the quartiles of its own group. A group without outliers loses nothing.

The sketches are DDSketches (Masson, Rim and Lee, 2019) kept as rows: counts in buckets whose edges grow by a fixed
factor. They merge by adding counts, so the limits don't depend on how the corpus is partitioned or delivered.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflens.llm.corpus import WORD_PATTERN, wrap_rows_in_struct, document_key, text
from shelflens.llm.key_filter import bloom_anti_join
from shelflens.operators.joins import salted_lookup
from shelflens.workspace import materialize

SYMBOL = r"[#*$%&|<>]"
CAPITAL = r"\p{Lu}"
WINDOW_WORDS = 5
START_BITS = 31
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

RELATIVE_ERROR = 0.01
BUCKET_GROWTH = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
FENCE_IN_QUARTILE_RANGES = 3.0
LEAST_GROUP_SIZE = 100


class QualitySignal(NamedTuple):
    """One count per another. The quartiles are taken to be at least ``least_spread`` apart.

    Otherwise a group in which most documents have no symbol at all would reject those with a single one.
    """

    count: str
    per: str
    least_spread: float
    may_be_too_low: bool = False


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 0.75, may_be_too_low=True),
    "symbols": QualitySignal("n_symbols", "n_words", 0.03),
    "capitals": QualitySignal("n_capitals", "word_chars", 0.06),
    "repeated_lines": QualitySignal("n_dup_lines", "n_lines", 0.1),
    "repeated_words": QualitySignal("n_repeat_words", "n_words", 0.05),
}


def evaluate_quality(
    docs: DataFrame,
    fence: float = FENCE_IN_QUARTILE_RANGES,
    least_group_size: int = LEAST_GROUP_SIZE,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Per row: ``doc_id``, the base counts and ``base_failed`` of `measure_texts`, ``kept``, and its ``outliers``.

    ``outliers`` names the `SIGNALS` that lie beyond the `adaptive_limits` of the row's ``lang`` and ``source``. A row
    is kept if there are none and it doesn't fail the base rules; a value equal to a limit is within it.

    ``earlier`` may hold the `sketch_signals` of documents that came before. A new delivery then gets the verdicts that
    it would get as part of the whole corpus, which isn't read again.

    Null, empty and blank texts have counts of zero and fail the base rules. Texts of any length are measured whole. A
    null language or source is one of its own. Null ids and repeated rows count like any other, and the same input
    always gets the same verdicts. An empty table gives no rows, and other columns are ignored.
    """
    judged = _with_quality_flags(docs, fence, least_group_size, earlier)
    return judged.select(
        "document.doc_id", *BASE_COUNTS, "base_failed", "kept", "outliers"
    )


def drop_low_quality(
    docs: DataFrame,
    fence: float = FENCE_IN_QUARTILE_RANGES,
    least_group_size: int = LEAST_GROUP_SIZE,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """The rows that `judge_quality` keeps, with all their columns."""
    judged = _with_quality_flags(docs, fence, least_group_size, earlier)
    rejected = materialize(
        judged.where("NOT kept").select("document", "group").distinct(), "rejected"
    )
    return bloom_anti_join(
        wrap_rows_in_struct(docs, document_key(), _group_key()), rejected
    ).select("row.*")


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Each row's ``document`` key, its ``group`` of language and source, its counts and ``base_failed``; no shuffle.

    ``word_chars`` counts the code points in words. ``n_lines`` counts the lines that have a word, and ``n_dup_lines``
    those equal to an earlier one. ``n_repeat_words`` counts the words in any five-word window that occurs twice or
    more. The base rules fail a text of under ten words, or with more than a fifth of them repeated.
    """
    words, lines = F.col("words"), F.col("lines")
    pieces = docs.select(document_key(), _group_key(), text()).withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL)),
        "n_capitals": F.regexp_count("text", F.lit(CAPITAL)),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _evaluate_once(words, _count_repeated_words),
    }
    measured = pieces.select(
        "document",
        "group",
        *(count.cast("long").alias(name) for name, count in counts.items())
    )
    n_words = F.col("n_words")
    too_repetitive = 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * n_words
    return measured.withColumn("base_failed", (n_words < LEAST_WORDS) | too_repetitive)


def sketch_signals(measured: DataFrame) -> DataFrame:
    """How many of the rows that pass the base rules (``weight``) lie in each ``bucket`` of each ``group``'s signals.

    Zero has the null bucket. The union of two such tables is the sketch of both corpora.
    """
    values = measured.where("NOT base_failed").select(
        "group", F.explode(_signal_values()).alias("signal", "value")
    )
    bucket = F.ceil(F.ln("value") / math.log(BUCKET_GROWTH)).alias("bucket")
    return values.groupBy("group", "signal", bucket).agg(F.count("*").alias("weight"))


def adaptive_limits(
    sketches: DataFrame,
    fence: float = FENCE_IN_QUARTILE_RANGES,
    least_group_size: int = LEAST_GROUP_SIZE,
) -> DataFrame:
    """Each ``group``'s ``limits``: for every signal, ``fence`` quartile ranges beyond the quartiles.

    A group of under ``least_group_size`` documents says too little about itself. It takes the merged sketches of its
    language or, if that is as rare, of the whole corpus.
    """
    scopes = {
        "group": F.col("group"),
        "language": F.struct("group.lang"),
        "corpus": F.lit(0),
    }
    scoped = sketches.withColumns(scopes)
    own, language, corpus = (_scope_limits(scoped, scope, fence) for scope in scopes)

    def if_supported(limits: DataFrame, name: str) -> DataFrame:
        return limits.select(
            limits.columns[0],
            F.when(F.col("size") >= least_group_size, F.col("limits")).alias(name),
        )

    groups = if_supported(own, "own").withColumn("language", scopes["language"])
    offered = salted_lookup(
        groups, if_supported(language, "shared"), ["language"], "group"
    )
    return offered.select(
        "group",
        F.coalesce("own", "shared", corpus.select("limits").scalar()).alias("limits"),
    )


def _with_quality_flags(
    docs: DataFrame, fence: float, least_group_size: int, earlier: DataFrame | None
) -> DataFrame:
    measured = materialize(
        compute_text_metrics(docs).withColumn(
            "serial", F.monotonically_increasing_id()
        ),
        "text-measures",
    )
    own = sketch_signals(measured)
    sketches = materialize(
        own if earlier is None else own.unionByName(earlier), "signal-sketches"
    )
    limits = materialize(
        adaptive_limits(sketches, fence, least_group_size), "signal-limits"
    )
    outliers = F.filter(
        "limits",
        lambda limit: ~_signal_values()[limit.signal].between(limit.low, limit.high),
    )
    return (
        salted_lookup(measured, limits, ["group"], "serial", "left")
        .withColumn("outliers", F.coalesce(outliers["signal"], F.array()))
        .withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))
    )


def _scope_limits(sketches: DataFrame, scope: str, fence: float) -> DataFrame:
    """Merge the sketches that agree in column ``scope``, and give the ``size`` and ``limits`` of each."""
    merged = sketches.groupBy(scope, "signal", "bucket").agg(
        F.sum("weight").alias("weight")
    )
    sketch = Window.partitionBy(scope, "signal")
    ranked = merged.withColumns(
        {
            "through": F.sum("weight").over(sketch.orderBy("bucket")),
            "size": F.sum("weight").over(sketch),
        }
    )
    value = F.zeroifnull(
        2 * F.pow(F.lit(BUCKET_GROWTH), "bucket") / (1 + BUCKET_GROWTH)
    )
    q1, q3 = (
        F.min(F.when(F.col("through") >= share * F.col("size"), value))
        for share in (0.25, 0.75)
    )
    reach = fence * F.greatest(
        q3 - q1,
        _lookup_signal_setting([signal.least_spread for signal in SIGNALS.values()]),
    )
    low = F.when(
        _lookup_signal_setting([signal.may_be_too_low for signal in SIGNALS.values()]),
        q1 - reach,
    ).otherwise(0.0)
    return (
        ranked.groupBy(scope, "signal", "size")
        .agg(low.alias("low"), (q3 + reach).alias("high"))
        .groupBy(scope, "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("signal", "low", "high"))).alias(
                "limits"
            )
        )
    )


def _group_key() -> Column:
    """Language and source as a join key that matches null with null."""
    return (
        F.struct("lang", "source")
        .cast("struct<lang: string, source: string>")
        .alias("group")
    )


def _signal_values() -> Column:
    ratios = (F.try_divide(signal.count, signal.per) for signal in SIGNALS.values())
    return F.map_from_arrays(F.lit(list(SIGNALS)), F.array(*ratios))


def _lookup_signal_setting(settings: Sequence[object]) -> Column:
    return F.map_from_arrays(F.lit(list(SIGNALS)), F.lit(list(settings)))[
        F.col("signal")
    ]


def _count_repeated_words(words: Column) -> Column:
    """How many words the repeated windows cover.

    Windows are sorted as numbers, a hash above their start. Only those that share a hash are spelled out, again with
    their start last, and compared word for word.
    """

    def window_at(start: Column) -> list[Column]:
        return [F.get(words, start + step) for step in range(WINDOW_WORDS)]

    def hashed(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*window_at(start)), START_BITS).bitwiseOR(start)

    def spelled(number: Column) -> Column:
        start = number.bitwiseAND((1 << START_BITS) - 1).cast("int")
        return F.concat_ws(" ", *window_at(start), start.cast("string"))

    last_start = F.size(words) - WINDOW_WORDS
    numbers = F.transform(F.sequence(F.lit(0), last_start), hashed)
    suspects = F.array_distinct(
        _filter_duplicate_prefixes(
            numbers, lambda number: F.shiftright(number, START_BITS)
        )
    )
    repeated = _filter_duplicate_prefixes(
        F.transform(suspects, spelled),
        lambda window: F.substring_index(window, " ", WINDOW_WORDS),
    )
    starts = F.sort_array(
        F.transform(
            repeated, lambda window: F.substring_index(window, " ", -1).cast("int")
        )
    )
    newly_covered = _zip_with_next(
        starts, lambda start, following: F.least(following - start, F.lit(WINDOW_WORDS))
    )
    return F.when(
        last_start > 0,
        F.aggregate(newly_covered, F.lit(0), lambda total, more: total + more),
    ).otherwise(0)


def _filter_duplicate_prefixes(
    items: Column, leading_part: Callable[[Column], Column]
) -> Column:
    """The items whose leading part another has too, some of them twice."""

    def both_if_alike(item: Column, following: Column) -> Column:
        return F.when(
            leading_part(item) == leading_part(following), F.array(item, following)
        )

    return F.flatten(
        F.array_compact(_zip_with_next(F.sort_array(items), both_if_alike))
    )


def _zip_with_next(
    items: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each item with the next, and the last with null."""
    return _evaluate_once(
        items, lambda own: F.zip_with(own, F.slice(own, 2, F.size(own)), combine)
    )


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``. As a lambda's argument, the value isn't computed again wherever it is mentioned."""
    return F.transform(F.array(value), use)[0]
