"""Substring deduplication by super-k-mer partitioning: remove passages that occur in an earlier document.

A window's minimiser is the smallest hash among its word n-grams, so equal windows have equal minimisers. Consecutive
windows with the same minimiser form a super-k-mer, which is shuffled to that minimiser's bucket as one packed string.
Each bucket unpacks and sorts its windows, so matching is exact: hashes are only used for partitioning.

Minimisers are counted first. One that occurs in a single document can't produce a match, so its strings are skipped.
A hot minimiser is salted across several buckets. Each of these deduplicates locally, leaving one document per distinct
window, and regroups the remaining windows into new super-k-mers using a longer minimiser. These are counted and
shuffled in the same way, until no bucket is split. A string repeated within a document is shuffled once, with all its
start positions, and a text that shares nothing with other documents is never shuffled.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflens.llm.batches import (
    Batches,
    Words,
    lengths_to_offsets,
    enumerate_runs,
    hash_strings,
    find_run_offsets,
    slice_batches,
    split_words,
    rebatch_by_key,
)
from shelflens.llm.corpus import DOCUMENT_KEY_SCHEMA, document_key, text
from shelflens.llm.key_filter import split_by_bloom_filter
from shelflens.workspace import materialize

MINIMISER_WORDS = 12
WINDOWS_PER_STRING = 64
STRINGS_PER_BUCKET = 256
STRINGS_PER_SORT = 2048
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SUPER_KMERS = f"{DOCUMENT_KEY_SCHEMA}, minimiser long, start int, length int"
STRINGS = f"{DOCUMENT_KEY_SCHEMA}, starts array<int>, offset int, packed string, bucket long, split boolean"
FINDINGS = f"{DOCUMENT_KEY_SCHEMA}, starts array<int>, offset int, length int, packed string, minimiser long"
RESULT = "doc_id long, n_words long, n_removed long, removed array<struct<start: int, stop: int>>, text string"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, strings_per_bucket: int = STRINGS_PER_BUCKET
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_removed``, ``removed`` word spans and remaining ``text``.

    A word is removed if it lies in ``window`` consecutive words that also occur in a document with a smaller id.
    Windows are matched against the original input, and the remaining words are joined by single spaces. Spans are
    zero-based with an exclusive ``stop``.

    Nothing is removed from null, empty or short texts. Repeats within one document, or between rows with the same id,
    are retained. Rows with a null id can't be ordered, so they are excluded from matching on both sides. Empty input
    returns no rows, and extra columns are ignored. Texts are never truncated, however long or repetitive they
    are.
    """
    if window < 1 or strings_per_bucket < 2:
        raise ValueError("A window needs at least one word, and a bucket two strings")
    texts = docs.select(document_key(), text())
    routes = materialize(
        _route_super_kmers(texts, window, strings_per_bucket), "routes"
    )
    _, candidates = split_by_bloom_filter(texts, routes.select("document"))
    strings = candidates.join(routes, "document").mapInArrow(
        lambda batches: map(_pack_super_kmers, slice_batches(batches)), STRINGS
    )
    duplicates = reduce(DataFrame.union, _repeats(strings, window, strings_per_bucket))
    start = (F.col("start") + F.col("offset")).alias("start")
    span = F.struct(start, (start + F.col("length")).alias("stop"))
    spans = (
        duplicates.withColumn("start", F.explode("starts"))
        .groupBy("document")
        .agg(F.collect_set(span).alias("spans"))
    )
    spans = materialize(spans, "repeated-spans")
    unmatched, maybe_matched = split_by_bloom_filter(texts, spans.select("document"))
    with_spans = maybe_matched.join(spans, "document", "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    return with_spans.mapInArrow(
        lambda batches: map(_remove_spans, slice_batches(batches)), RESULT
    )


def super_kmers(
    words: Words, window: int, level: int = 0
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Group consecutive windows that share a minimiser into super-k-mers.

    Returns each super-k-mer's text index, and its ``minimiser``, ``start`` and ``length`` in words. Each ``level``
    lengthens the minimiser by two thirds of the remaining gap to the window size.
    """
    ngram_size = window - (window - min(MINIMISER_WORDS, (window + 1) // 2)) // 3**level
    text_idx, position = enumerate_runs(np.maximum(words.counts - window + 1, 0))
    minimisers = _sliding_minimisers(hash_strings(words.values), ngram_size, window)[
        words.bounds[text_idx] + position
    ]
    run_idx, position_in_run = enumerate_runs(
        np.diff(find_run_offsets(text_idx, minimisers))
    )
    bounds = find_run_offsets(run_idx, position_in_run // WINDOWS_PER_STRING)
    first = bounds[:-1]
    return text_idx[first], {
        "minimiser": minimisers[first].view(np.int64),
        "start": position[first].astype(np.int32),
        "length": (np.diff(bounds) + window - 1).astype(np.int32),
    }


def _sliding_minimisers(hashes: np.ndarray, width: int, window: int) -> np.ndarray:
    minimisers = hashes
    for offset in range(1, width):
        minimisers = minimisers[:-1] * HASH_MULTIPLIER + hashes[offset:]
    step = 1
    while width < window:
        minimisers = np.minimum(minimisers[:-step], minimisers[step:])
        width += step
        step = min(2 * step, window - width)
    return minimisers


def _route_super_kmers(
    texts: DataFrame, window: int, strings_per_bucket: int
) -> DataFrame:
    """Collect each document's super-k-mers that may match another document, with their target buckets."""

    def extract_kmers(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            doc_idx, columns = super_kmers(split_words(batch["text"]), window)
            yield pa.record_batch(
                {"document": batch["document"].take(doc_idx), **columns}
            )

    kmers = materialize(
        texts.where("document.doc_id IS NOT NULL").mapInArrow(
            extract_kmers, SUPER_KMERS
        ),
        "super-kmers",
    )
    route = F.struct("bucket", "split", "start", "length")
    bucketed = _assign_buckets(kmers, F.count("*"), strings_per_bucket)
    return bucketed.groupBy("document").agg(F.collect_set(route).alias("routes"))


def _assign_buckets(
    strings: DataFrame, load: Column, strings_per_bucket: int
) -> DataFrame:
    """Filter materialized ``strings`` to minimisers shared across documents; add ``bucket`` and a ``split`` flag."""
    minimiser_stats = strings.groupBy("minimiser").agg(
        F.ceil(load / strings_per_bucket).alias("buckets"),
        (F.min("document.doc_id") < F.max("document.doc_id")).alias("shared"),
    )
    shared = materialize(
        minimiser_stats.where("shared").drop("shared"), "shared-minimisers"
    )
    bucket = F.xxhash64("minimiser", F.pmod(F.xxhash64("document.doc_id"), "buckets"))
    return strings.join(shared, "minimiser").withColumns(
        {"bucket": bucket, "split": F.col("buckets") > 1}
    )


def _repeats(
    strings: DataFrame, window: int, strings_per_bucket: int, level: int = 0
) -> Iterator[DataFrame]:
    """Yield the spans that duplicate an earlier document, one DataFrame per level, recursing on split buckets."""

    def scan_buckets(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket", STRINGS_PER_SORT):
            yield from _find_duplicate_spans(batch, window, level + 1)

    partitioned = strings.repartition("bucket").sortWithinPartitions("bucket")
    results = materialize(
        partitioned.mapInArrow(scan_buckets, FINDINGS), "window-findings"
    )
    yield results.where("minimiser IS NULL")
    if not (unresolved := results.where("minimiser IS NOT NULL")).isEmpty():
        # Once a minimiser spans its window, each bucket emits one document, so counting documents ensures convergence.
        load = (
            F.count_distinct("document.doc_id") if 3**level >= window else F.count("*")
        )
        yield from _repeats(
            _assign_buckets(unresolved, load, strings_per_bucket),
            window,
            strings_per_bucket,
            level + 1,
        )


def _slice_word_spans(words: Words, first: np.ndarray, lengths: np.ndarray) -> Words:
    span_idx, position = enumerate_runs(lengths)
    return Words(
        words.values.take(first[span_idx] + position), lengths_to_offsets(lengths)
    )


def _pack_super_kmers(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Pack each document's routed super-k-mers as strings, merging duplicates into one row with several ``starts``."""
    words = split_words(batch["text"])
    doc_idx = batch["routes"].value_parent_indices().to_numpy()
    bucket, split, start, length = batch["routes"].flatten().flatten()
    packed = _slice_word_spans(
        words, words.bounds[doc_idx] + start.to_numpy(), length.to_numpy()
    ).joined()
    string_ids = packed.dictionary_encode().indices.to_numpy()
    order = np.lexsort((string_ids, doc_idx))
    bounds = find_run_offsets(doc_idx[order], string_ids[order])
    first = order[bounds[:-1]]
    return pa.record_batch(
        {
            "document": batch["document"].take(doc_idx[first]),
            "starts": pa.ListArray.from_arrays(
                bounds.astype(np.int32), start.take(order)
            ),
            "offset": np.zeros(len(first), np.int32),
            "packed": packed.take(first),
            "bucket": bucket.take(first),
            "split": split.take(first),
        }
    )


def _find_duplicate_spans(
    batch: pa.RecordBatch, window: int, next_level: int
) -> Iterator[pa.RecordBatch]:
    """Yield spans that duplicate an earlier document in the batch, then split buckets' unresolved windows, repacked."""
    strings = batch["packed"].dictionary_encode()
    words = split_words(strings.dictionary)
    string_ids = strings.indices.to_numpy()
    window_counts = words.counts - window + 1
    string_idx, offset = enumerate_runs(window_counts)
    first_words = words.bounds[string_idx] + offset
    encoded_windows = sliding_window_view(
        words.values.dictionary_encode().indices.to_numpy(), window
    )[first_words]
    _, ranks = np.unique(
        encoded_windows.view(f"V{encoded_windows.itemsize * window}").ravel(),
        return_inverse=True,
    )

    row_idx, offset = enumerate_runs(window_counts[string_ids])
    window_idx = lengths_to_offsets(window_counts)[string_ids[row_idx]] + offset
    doc_ids = batch["document"].field("doc_id").to_numpy()[row_idx]
    min_doc_ids = np.full(len(ranks), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, ranks[window_idx], doc_ids)
    is_duplicate = doc_ids > min_doc_ids[ranks[window_idx]]
    offsets = (batch["offset"].to_numpy()[row_idx] + offset).astype(np.int32)

    def build_spans(
        first: np.ndarray, lengths: np.ndarray, packed: pa.Array, minimisers: pa.Array
    ) -> pa.RecordBatch:
        source_columns = {
            name: batch[name].take(row_idx[first]) for name in ("document", "starts")
        }
        span_columns = {"offset": offsets[first], "length": lengths.astype(np.int32)}
        return pa.record_batch(
            {
                **source_columns,
                **span_columns,
                "packed": packed,
                "minimiser": minimisers,
            }
        )

    first, stop = _find_marked_runs(row_idx, is_duplicate)
    null_columns = (pa.nulls(len(first), dtype) for dtype in (pa.string(), pa.int64()))
    yield build_spans(first, stop - first + window - 1, *null_columns)
    first, stop = _find_marked_runs(
        row_idx, batch["split"].to_numpy(zero_copy_only=False)[row_idx] & ~is_duplicate
    )
    if len(first):
        unresolved = _slice_word_spans(
            words, first_words[window_idx[first]], stop - first + window - 1
        )
        run_idx, kmers = super_kmers(unresolved, window, next_level)
        first = first[run_idx] + kmers["start"]
        packed = _slice_word_spans(
            words, first_words[window_idx[first]], kmers["length"]
        ).joined()
        yield build_spans(first, kmers["length"], packed, pa.array(kmers["minimiser"]))


def _find_marked_runs(
    group_ids: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    bounds = find_run_offsets(group_ids, mask)
    run_mask = mask[bounds[:-1]]
    return bounds[:-1][run_mask], bounds[1:][run_mask]


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(batch["text"])
    spans = batch["spans"].flatten()
    doc_offsets = np.repeat(
        words.bounds[:-1], batch["spans"].value_lengths().fill_null(0).to_numpy()
    )
    start_counts, stop_counts = (
        np.bincount(
            doc_offsets + spans.field(name).to_numpy(), minlength=len(words.values) + 1
        )
        for name in ("start", "stop")
    )
    is_removed = np.cumsum(start_counts - stop_counts)[:-1] > 0
    doc_idx = words.owners
    first, stop = _find_marked_runs(doc_idx, is_removed)
    merged = [
        (endpoint - words.bounds[doc_idx[first]]).astype(np.int32)
        for endpoint in (first, stop)
    ]
    span_bounds = np.searchsorted(first, words.bounds).astype(np.int32)
    remaining_words = words.where(~is_removed)
    return pa.record_batch(
        {
            "doc_id": batch["document"].field("doc_id"),
            "n_words": words.counts,
            "n_removed": words.counts - remaining_words.counts,
            "removed": pa.ListArray.from_arrays(
                span_bounds, pa.StructArray.from_arrays(merged, ["start", "stop"])
            ),
            "text": remaining_words.joined(),
        }
    )
