"""Near-duplicate detection with SimHash fingerprints and a Gray-order hierarchical index.

Distinct fingerprints are range-partitioned and sorted by Gray rank, then split into equal-sized pages regardless of
skew. The upper index levels yield candidate page pairs; tasks then search the lower levels within each pair.

An index prunes best on its leading bits, so one is built for each of ``max_distance + 1`` bit rotations. Fingerprints
within ``max_distance`` share the whole prefix of at least one rotation, so each search can also prune groups whose
prefixes differ. There are no false negatives.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelflens.llm.batches import (
    Batches,
    Words,
    lengths_to_offsets,
    byte_lengths,
    enumerate_runs,
    find_run_offsets,
    slice_batches,
    split_words,
)
from shelflens.llm.components import EDGE_SCHEMA, contract_to_stars, with_components
from shelflens.llm.corpus import (
    DOCUMENT_KEY_SCHEMA,
    wrap_rows_in_struct,
    document_key,
    text,
)
from shelflens.llm.gray_index import Level, leaves, find_near_pairs
from shelflens.llm.key_filter import split_by_bloom_filter
from shelflens.operators.ranking import first_row_per_group
from shelflens.workspace import materialize

SEED = 42
PAGE_SIZE = 4096
MAX_PAGES = 1 << 20
PAGE_SCHEMA = "turn int, page long, mask long, pattern long, codes array<long>, fingerprints array<long>"
BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id``, the smallest id in its component.

    Two documents are connected if the Hamming distance of their fingerprints is at most ``max_distance``. Null, empty
    and blank texts have fingerprint zero and are matched like any other row, as are duplicate rows. A row with a null
    id belongs to its component but never labels it, so ``component_id`` is null only if all ids in the component are.
    Empty input returns no rows, and extra columns are ignored.
    """
    fingerprint_hex = F.lower(F.lpad(F.hex("node"), 16, "0"))
    grouped = _with_simhash_groups(docs, shingle_words, max_distance, page_size)
    return grouped.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the row with the smallest id in each of the `simhash_groups`, with all its original columns.

    Rows in singleton groups aren't shuffled, except for Bloom filter false positives.
    """
    grouped = materialize(
        _with_simhash_groups(docs, shingle_words, max_distance, PAGE_SIZE),
        "near-copy-groups",
    )
    canonical_key = F.when(
        F.col("doc_id").eqNullSafe(F.col("component_id")), F.col("document")
    )
    canonical = grouped.groupBy("root").agg(
        F.min(canonical_key).alias("document"), F.count("*").alias("members")
    )
    canonical = materialize(canonical, "group-keepers")
    non_canonical = (
        grouped.select("document").distinct().join(canonical, "document", "left_anti")
    )
    duplicate_keys = materialize(
        non_canonical.union(canonical.where("members > 1").select("document")),
        "near-copies",
    )
    singletons, candidates = split_by_bloom_filter(
        wrap_rows_in_struct(docs, document_key()), duplicate_keys
    )
    deduplicated = first_row_per_group(
        candidates.join(canonical, "document", "left_semi"), ["document"], ["document"]
    )
    return singletons.unionByName(deduplicated).select("row.*")


def fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in over half of its shingles' XXH64 hashes, after ASCII lowercasing.

    A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    joined_bytes = (
        Words(words.values, words.bounds[[0, -1]]).joined().cast(pa.binary())[0].as_py()
    )
    word_starts = lengths_to_offsets(byte_lengths(words.values) + 1)
    width = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(width > 0, words.counts - width + 1, 0)
    doc_idx, position = enumerate_runs(n_shingles)
    first_word = words.bounds[doc_idx] + position
    spans = zip(
        word_starts[first_word].tolist(),
        (word_starts[first_word + width[doc_idx]] - 1).tolist(),
    )
    hashes = np.fromiter(
        (xxh64_intdigest(joined_bytes[start:stop], SEED) for start, stop in spans),
        "<u8",
        len(doc_idx),
    )
    bit_counts = [
        np.bincount(256 * doc_idx + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def link_similar_fingerprints(
    nodes: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return edges that give the same connected components as all fingerprint pairs within ``max_distance``.

    ``nodes`` should be materialized, with the fingerprints in column ``node``. ``page_size`` is increased if needed to
    keep the page count near `MAX_PAGES`, which bounds the size of the upper index.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    prefix_bits = 64 // (max_distance + 1)
    prefix_mask = ((1 << prefix_bits) - 1) << (64 - prefix_bits)
    page_size = max(page_size, math.ceil(nodes.count() / MAX_PAGES))
    pages = _build_pages(
        nodes.select("node").distinct(),
        [prefix_bits * i for i in range(max_distance + 1)],
        page_size,
    )

    def find_page_pairs(summaries: pa.Table) -> pa.Table:
        summaries = summaries.sort_by("page")
        level = Level(
            *(summaries[name].to_numpy().view(np.uint64) for name in Level._fields)
        )
        left, right = map(
            np.concatenate,
            zip(*find_near_pairs(level, level, max_distance, prefix_mask)),
        )
        return (
            summaries.select(["turn", "page"])
            .take(left)
            .append_column("other", summaries["page"].take(right))
        )

    def find_edges(batches: Batches) -> Iterator[pa.RecordBatch]:
        for same_page, *lists in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            left_codes, left_nodes, right_codes, right_nodes = (
                column.values.to_numpy() for column in lists
            )
            left = leaves(left_codes)
            right = left if same_page.as_py() else leaves(right_codes)
            for a, b in find_near_pairs(left, right, max_distance, prefix_mask):
                yield pa.record_batch(contract_to_stars(left_nodes[a], right_nodes[b]))

    summaries = pages.select("turn", "page", "mask", "pattern")
    page_pairs = summaries.groupBy("turn").applyInArrow(
        find_page_pairs, "turn int, page long, other long"
    )
    other_pages = pages.selectExpr(
        "turn",
        "page AS other",
        "codes AS other_codes",
        "fingerprints AS other_fingerprints",
    )
    return (
        page_pairs.join(pages, ["turn", "page"])
        .join(other_pages, ["turn", "other"])
        .selectExpr(
            "page = other AS same",
            "codes",
            "fingerprints",
            "other_codes",
            "other_fingerprints",
        )
        .mapInArrow(find_edges, EDGE_SCHEMA)
    )


def _with_simhash_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, page_size: int
) -> DataFrame:
    def fingerprint_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "node": fingerprints(batch["text"], shingle_words),
                }
            )

    nodes = docs.select(document_key(), text()).mapInArrow(
        fingerprint_batches, f"{DOCUMENT_KEY_SCHEMA}, node long"
    )
    nodes = materialize(
        nodes.withColumn("doc_id", F.col("document.doc_id")), "fingerprints"
    )
    return with_components(
        nodes, link_similar_fingerprints(nodes, max_distance, page_size), "doc_id"
    )


def _build_pages(
    distinct_nodes: DataFrame, shifts: list[int], page_size: int
) -> DataFrame:
    """Sort each rotation of the fingerprints in Gray order and split it into pages keyed by their first rank."""

    def paginate(batches: Batches) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= page_size:
                yield _build_page_batch(pa.concat_batches(buffer), page_size)
                buffer = []
        if buffer:
            yield _build_page_batch(pa.concat_batches(buffer), page_size)

    rotations = F.array(*(_rotate_left(F.col("node"), shift) for shift in shifts))
    ranked = distinct_nodes.select(
        "node", F.posexplode(rotations).alias("turn", "code")
    ).withColumn("rank", F.col("code"))
    for step in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", step))
        )
    ordered = ranked.repartitionByRange("turn", "rank").sortWithinPartitions(
        "turn", "rank"
    )
    return materialize(ordered.mapInArrow(paginate, PAGE_SCHEMA), "gray-pages")


def _build_page_batch(entries: pa.RecordBatch, page_size: int) -> pa.RecordBatch:
    bounds = find_run_offsets(
        entries["turn"].to_numpy(), np.arange(len(entries)) // page_size
    )
    codes = entries["code"].to_numpy()
    first_entries = entries.take(bounds[:-1])
    summaries = [
        leaves(codes[start:stop]).parents(page_size) for start, stop in pairwise(bounds)
    ]
    mask, pattern = (np.concatenate(part).view(np.int64) for part in zip(*summaries))
    lists = [
        pa.ListArray.from_arrays(bounds.astype(np.int32), entries[name])
        for name in ("code", "node")
    ]
    columns = [first_entries["turn"], first_entries["rank"], mask, pattern, *lists]
    return pa.record_batch(
        columns, names=["turn", "page", "mask", "pattern", "codes", "fingerprints"]
    )


def _rotate_left(bits: Column, shift: int) -> Column:
    return (
        F.shiftleft(bits, shift).bitwiseOR(F.shiftrightunsigned(bits, 64 - shift))
        if shift
        else bits
    )
