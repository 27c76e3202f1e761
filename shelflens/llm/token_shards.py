"""Store token ids as binary shards in document order, with Re-Pair grammar compression and random access.

A token store is a directory. ``shards/`` holds files of whole documents, and ``manifest/`` is a Parquet table with each
shard's name, id range, token count and ``start`` offset in the global token stream. Shards are content-addressed and
become visible only once the manifest lists them, so retried or duplicate tasks can't corrupt or duplicate data.

A shard is little-endian: a `HEADER_FORMAT` header (magic bytes, document count, grammar count, ids per grammar), one
`DOCUMENT_DTYPE` entry per document, the 64-bit size of each grammar, and the grammars. A shard has one grammar unless a
single document exceeds the target shard size.
"""

import hashlib
import json
import os
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from shelflens.llm.batches import (
    Batches,
    lengths_to_offsets,
    to_binary_array,
    flatten_bytes,
    cache_per_worker,
    slice_batches,
)
from shelflens.llm.chunks import (
    TOKEN_ID_DTYPE,
    TEXT_BYTES_PER_CALL,
    ChunkEncoder,
    find_chunk_offsets,
)
from shelflens.llm.corpus import doc_id, valid_text
from shelflens.llm.grammar import compress, grammar_from_bytes
from shelflens.session import get_shuffle_parallelism
from shelflens.sources.files import resolve_folder
from shelflens.workspace import materialize

Document = tuple[int | None, np.ndarray]

TOKENS_PER_SHARD = 1 << 20
CHUNKS_PER_STRING = 256
MAGIC = b"REPAIR01"
HEADER_FORMAT = "<8sQQQ"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
MANIFEST_SCHEMA = pa.schema(
    {
        "shard": pa.string(),
        "part": pa.int32(),
        "number": pa.int32(),
        "first_id": pa.int64(),
        "last_id": pa.int64(),
        "n_tokens": pa.int64(),
        "n_bytes": pa.int64(),
    }
)


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer: Path | str,
    end_id: int = 0,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> None:
    """Encode every text with a ``tokenizers`` file, append ``end_id``, and write a new store in ascending id order.

    No special tokens are added, and special token strings in a text are encoded as ordinary text. A null or empty text
    produces only ``end_id``. Rows with a null id come first. Rows with duplicate ids are all written, ordered by text
    hash. Empty input produces a store with no shards, and other columns are ignored.
    """
    spark = docs.sparkSession
    shard_dir = resolve_folder(spark, f"{path}/shards")
    get_encoder = cache_per_worker(
        spark, _make_text_encoder, Path(tokenizer).read_bytes()
    )

    def tokenize(batches: Batches) -> Iterator[Document]:
        for batch in slice_batches(batches, size=TEXT_BYTES_PER_CALL):
            ids, offsets = get_encoder()(batch["text"])
            terminated_ids = np.insert(ids, offsets[1:], end_id)
            yield from zip(
                batch["doc_id"].to_pylist(),
                np.split(
                    terminated_ids, lengths_to_offsets(np.diff(offsets) + 1)[1:-1]
                ),
            )

    def write_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for shard_idx, documents in enumerate(
            _group_into_shards(tokenize(batches), tokens_per_shard)
        ):
            content = _serialize(documents, tokens_per_shard)
            name = f"{partition_id:06d}/{shard_idx:05d}-{hashlib.sha256(content).hexdigest()[:16]}.repair"
            shard_dir.write(name, [content])
            num_tokens = sum(len(ids) for _, ids in documents)
            entry = (
                name,
                partition_id,
                shard_idx,
                documents[0][0],
                documents[-1][0],
                num_tokens,
                len(content),
            )
            yield pa.record_batch([[value] for value in entry], MANIFEST_SCHEMA)

    sort_keys = "doc_id", F.xxhash64("text")
    sorted_docs = (
        docs.select(doc_id(), valid_text())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    manifest = materialize(
        sorted_docs.mapInArrow(write_partition, from_arrow_schema(MANIFEST_SCHEMA)),
        "written-shards",
    )
    _with_start_offsets(manifest).write.parquet(f"{path}/manifest")


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` offset, ``n_tokens``, and little-endian 32-bit ``ids``."""
    shard_dir = resolve_folder(spark, f"{path}/shards")

    def read_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with shard_dir.open(entry["shard"]) as file:
                reader = ShardReader(file)
                offsets = lengths_to_offsets(reader.documents["n_tokens"])
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            reader.documents["doc_id"].copy(),
                            mask=~reader.documents["has_id"],
                        ),
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(
                            reader.read(0, offsets[-1]).astype("<i4", copy=False),
                            offsets,
                        ),
                    }
                )

    manifest = (
        _read_manifest(spark, path)
        .select("shard", "start")
        .repartition(get_shuffle_parallelism(spark))
    )
    return manifest.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in ``[start, stop)``, returning one row of ``start`` and ``ids`` per overlapping shard."""
    shard_dir = resolve_folder(spark, f"{path}/shards")

    def read_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            local_start = max(start - entry["start"], 0)
            local_stop = min(stop - entry["start"], entry["n_tokens"])
            with shard_dir.open(entry["shard"]) as file:
                yield pa.record_batch(
                    {
                        "start": [entry["start"] + local_start],
                        "ids": [ShardReader(file).read(local_start, local_stop)],
                    }
                )

    overlap = F.least(F.lit(stop), F.col("start") + F.col("n_tokens")) - F.greatest(
        F.lit(start), "start"
    )
    overlapping_shards = _read_manifest(spark, path).where(overlap > 0)
    return overlapping_shards.repartition(get_shuffle_parallelism(spark)).mapInArrow(
        read_partition, "start long, ids array<int>"
    )


class ShardReader:
    """A reader for an open shard file, providing its ``documents`` table and random access to its token ids."""

    def __init__(self, file: pa.NativeFile) -> None:
        magic, num_documents, num_grammars, self._span = struct.unpack(
            HEADER_FORMAT, file.read(struct.calcsize(HEADER_FORMAT))
        )
        if magic != MAGIC:
            raise ValueError("The file isn't a token shard.")
        self.documents = np.frombuffer(
            file.read(num_documents * DOCUMENT_DTYPE.itemsize), DOCUMENT_DTYPE
        )
        grammar_sizes = np.frombuffer(file.read(8 * num_grammars), "<i8")
        self._file = file
        self._offsets = file.tell() + lengths_to_offsets(grammar_sizes)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, relative to the start of this shard."""
        parts = [np.empty(0, TOKEN_ID_DTYPE)]
        for grammar_idx in range(start // self._span, (stop - 1) // self._span + 1):
            (byte_start, byte_end), token_offset = (
                self._offsets[grammar_idx : grammar_idx + 2],
                grammar_idx * self._span,
            )
            grammar = grammar_from_bytes(
                self._file.read_at(byte_end - byte_start, byte_start)
            )
            parts.append(
                grammar.expand(
                    max(start - token_offset, 0), min(stop - token_offset, self._span)
                )
            )
        return np.concatenate(parts)


def _make_text_encoder(
    definition: bytes,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build a function from texts to ids and offsets. Plain byte-level tokenizers encode each distinct chunk once."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    config = json.loads(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    byte_level_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    is_plain = not config["normalizer"] and all(
        token["special"] for token in config["added_tokens"]
    )
    if not (
        is_plain
        and byte_level_config.items() <= (config["pre_tokenizer"] or {}).items()
    ):
        return partial(_encode_full_texts, tokenizer)
    token_bytes = np.array(
        [
            len(tokenizer.id_to_token(token_id))
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )
    return ChunkEncoder(partial(_encode_chunks, tokenizer, token_bytes)).encode


def _encode_full_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    encoded = [
        np.array(tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE)
        for text in texts.to_pylist()
    ]
    return np.concatenate(encoded), lengths_to_offsets([len(ids) for ids in encoded])


def _encode_chunks(
    tokenizer: Tokenizer, token_bytes: np.ndarray, chunks: pa.Array
) -> pa.Array:
    """Encode chunks in one call, concatenating adjacent chunks wherever the pre-tokenizer would split them again."""
    data, offsets = flatten_bytes(chunks)
    split_mask = ~np.isin(offsets, find_chunk_offsets(data, offsets[:0]))
    split_mask[::CHUNKS_PER_STRING] = split_mask[-1] = True
    strings = (
        to_binary_array(data, offsets[split_mask])
        .cast(pa.string())
        .to_numpy(zero_copy_only=False)
        .tolist()
    )
    encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID_DTYPE
    )
    return to_binary_array(
        ids, np.searchsorted(lengths_to_offsets(token_bytes[ids]), offsets)
    )


def _group_into_shards(
    documents: Iterable[Document], tokens_per_shard: int
) -> Iterator[list[Document]]:
    shard, num_tokens = [], 0
    for document in documents:
        if shard and num_tokens + len(document[1]) > tokens_per_shard:
            yield shard
            shard, num_tokens = [], 0
        shard.append(document)
        num_tokens += len(document[1])
    if shard:
        yield shard


def _serialize(documents: list[Document], tokens_per_grammar: int) -> bytes:
    doc_table = np.array(
        [
            (document_id or 0, document_id is not None, len(ids))
            for document_id, ids in documents
        ],
        DOCUMENT_DTYPE,
    )
    stream = np.concatenate([ids for _, ids in documents])
    grammars = [
        compress(stream[start : start + tokens_per_grammar]).to_bytes()
        for start in range(0, len(stream), tokens_per_grammar)
    ]
    grammar_sizes = np.array([len(grammar) for grammar in grammars], "<i8")
    header = struct.pack(
        HEADER_FORMAT, MAGIC, len(doc_table), len(grammars), tokens_per_grammar
    )
    return b"".join([header, doc_table.tobytes(), grammar_sizes.tobytes(), *grammars])


def _with_start_offsets(shards: DataFrame) -> DataFrame:
    """Add each shard's offset in the token stream. The single-partition window sees only one row per write task."""
    partition_totals = (
        shards.groupBy("part")
        .agg(F.sum("n_tokens").alias("total"))
        .withColumn("stream", F.col("part") * 0)
    )
    partition_offset = F.sum("total").over(
        Window.partitionBy("stream").orderBy("part")
    ) - F.col("total")
    offset_in_partition = F.sum("n_tokens").over(
        Window.partitionBy("part").orderBy("number")
    ) - F.col("n_tokens")
    joined = shards.join(
        partition_totals.select("part", partition_offset.alias("start")), "part"
    )
    return joined.withColumn("start", F.col("start") + offset_in_partition)


def _read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(
        from_arrow_schema(MANIFEST_SCHEMA).add("start", "long")
    ).parquet(f"{path}/manifest")
