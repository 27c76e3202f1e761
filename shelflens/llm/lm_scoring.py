"""Score documents by their marginal probability under a subword unigram language model.

A text is normalized to its lowercased words, each prefixed with one space, followed by an end-of-text piece. Its
probability is the sum over all segmentations of that sequence into pieces. No piece crosses a word boundary, so a
document's lattice is a chain of word lattices, and the forward algorithm runs once per distinct word in the corpus.

The pieces and their initial scores come from an existing SentencePiece vocabulary. The scores can then be refitted to
the training documents by expectation maximisation (EM); the set of pieces stays fixed.
"""

import hashlib
import math
from collections import Counter
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelflens.llm.batches import (
    Batches,
    Words,
    lengths_to_offsets,
    byte_lengths,
    cache_per_worker,
    slice_batches,
    split_words,
)
from shelflens.llm.corpus import doc_id, text
from shelflens.llm.lattice import PieceTrie
from shelflens.session import get_shuffle_parallelism
from shelflens.workspace import materialize

# Words are never empty, so the empty string is safe to use as the end-of-text token.
END = b""
WORD_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
PRIOR_COUNT = 1000.0
COMMON_WORDS = 1 << 21
# Longer words are keyed by a tab-prefixed digest. Words contain no tabs, so a digest can't collide with a word.
LONGEST_KEY = 32
WORD_BYTES_PER_LATTICE = 1 << 21
TEXT_BYTES_PER_COUNT = 1 << 23
SUMMED = ("n_known", "log_counts", "score")
PARTLY_SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, score double, rare array<binary>"


class Vocabulary(NamedTuple):
    """Subword pieces as bytes, with their probabilities. The first piece is `END`."""

    pieces: list[bytes]
    probabilities: np.ndarray


def read_vocabulary(path: Path | str) -> Vocabulary:
    """Load the pieces of a SentencePiece model, adding every single byte as a fallback so any text can be segmented.

    Unigram model scores are log probabilities. BPE model scores are negated ranks, which are converted to
    probabilities using Zipf's law. `END` and any added bytes get the probability of the rarest piece.
    """
    model = SentencePieceProcessor(model_file=str(path))
    special_checks = model.is_control, model.is_unknown, model.is_unused, model.is_byte
    normal_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(is_special(piece_id) for is_special in special_checks)
    ]
    scores = np.array([model.get_score(piece_id) for piece_id in normal_ids])
    weights = 1 / (1 - scores) if np.all(scores == np.rint(scores)) else np.exp(scores)
    pieces = (
        model.id_to_piece(piece_id).replace(WORD_MARK, " ").encode()
        for piece_id in normal_ids
    )
    subword_weights = {
        piece: weight for piece, weight in zip(pieces, weights) if b" " not in piece[1:]
    }
    fallback_weights = dict.fromkeys(
        [END, *(bytes([byte]) for byte in range(256))], min(subword_weights.values())
    )
    piece_weights = Counter(fallback_weights | subword_weights)
    return Vocabulary(
        list(piece_weights),
        np.array(list(piece_weights.values())) / piece_weights.total(),
    )


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column,
    refits: int = 1,
    common_words: int = COMMON_WORDS,
) -> DataFrame:
    """Score each row of ``docs`` under the unigram language model.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``score`` is the log10 probability of the text after ``refits`` EM iterations over the rows not ``held_out``.
    ``base_score`` is a baseline: the log10 probability under an add-one smoothed model of whole tokens (the words and
    `END`). ``n_known`` counts the tokens seen in training, and ``train_tokens`` is the training set's token count.

    Words with a relative frequency of at least ``1 / common_words`` are broadcast, long ones as digests, so the lookup
    table has at most ``common_words`` short keys. All other words are joined to their documents, and none is frequent
    enough to cause skew. Texts and words of any length are scored without truncation, in time linear in their bytes.

    A null or empty text consists of `END` only. Null ids and duplicate rows get no special handling, and a null
    ``held_out`` is treated as false. With no training rows, the vocabulary's initial scores are used. Empty input
    returns no rows; other columns are ignored.
    """
    texts = docs.select(
        doc_id(), F.coalesce(held_out, F.lit(False)).alias("held_out"), text()
    )
    token_counts = _count_tokens(texts)
    totals = token_counts.agg(
        F.sum("uses"), F.sum("train_uses"), F.count_if(F.col("train_uses") > 0)
    ).first()
    total_tokens, train_tokens, train_vocab_size = (total or 0 for total in totals)

    get_trie = cache_per_worker(docs.sparkSession, PieceTrie, vocabulary.pieces)
    probabilities = vocabulary.probabilities
    for _ in range(refits):
        smoothed_counts = (
            _expected_counts(token_counts, get_trie, np.log(probabilities))
            + PRIOR_COUNT * vocabulary.probabilities
        )
        probabilities = smoothed_counts / smoothed_counts.sum()
    token_scores = _score_tokens(token_counts, get_trie, np.log(probabilities))

    is_common = F.col("uses") >= total_tokens / common_words
    partial_scores = _add_up_common(
        texts,
        token_scores.where(is_common | (F.col("token") == END)).drop("uses").toArrow(),
    )
    rare_scores = partial_scores.select(
        "serial", F.explode("rare").alias("token")
    ).join(token_scores, "token")
    rare_sums = rare_scores.groupBy("serial").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in SUMMED)
    )

    def combine_sums(name: str) -> Column:
        return F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))

    return partial_scores.join(rare_sums, "serial", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        combine_sums("n_known").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (
            combine_sums("log_counts")
            - F.col("n_tokens") * math.log10(train_tokens + train_vocab_size + 1)
        ).alias("base_score"),
        combine_sums("score").alias("score"),
    )


def _tokenize_batch(batch: pa.RecordBatch) -> Words:
    words = split_words(pc.ascii_lower(batch["text"]))
    return Words(words.values.cast(pa.binary()), words.bounds)


def _token_key() -> Column:
    """Return the lookup key for ``token``: the token itself, or its digest if it exceeds `LONGEST_KEY` bytes."""
    digest = F.concat(F.lit(b"\t"), F.unhex(F.sha2("token", 256))).substr(
        1, LONGEST_KEY
    )
    return F.when(F.length("token") > LONGEST_KEY, digest).otherwise(F.col("token"))


def _token_keys_arrow(words: Words) -> Words:
    """Compute the same keys as `_token_key` on Arrow data, for use inside a task."""
    is_long = byte_lengths(words.values) > LONGEST_KEY
    digests = [
        (b"\t" + hashlib.sha256(word).digest())[:LONGEST_KEY]
        for word in words.values.filter(is_long).tolist()
    ]
    return words._replace(
        values=pc.replace_with_mask(
            words.values, is_long, pa.array(digests, pa.binary())
        )
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Count each distinct ``token`` across all rows (``uses``) and across training rows (``train_uses``)."""

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size=TEXT_BYTES_PER_COUNT):
            words = _tokenize_batch(batch)
            is_train = ~batch["held_out"].to_numpy(zero_copy_only=False)
            encoded = words.values.dictionary_encode()
            codes = encoded.indices.to_numpy()
            num_distinct = len(encoded.dictionary)
            train_counts = np.bincount(
                codes[is_train.repeat(words.counts)], minlength=num_distinct
            )
            yield pa.record_batch(
                {
                    "token": encoded.dictionary,
                    "uses": np.bincount(codes),
                    "train_uses": train_counts,
                }
            )
            yield pa.record_batch(
                {"token": [END], "uses": [len(batch)], "train_uses": [is_train.sum()]}
            )

    partial_counts = texts.select("held_out", "text").mapInArrow(
        count_partition, "token binary, uses long, train_uses long"
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("uses", "train_uses"))
    return materialize(partial_counts.groupBy("token").agg(*sum_exprs), "token-counts")


def _with_token_bytes(token_counts: DataFrame) -> DataFrame:
    """Add each token's bytes to segment as ``spelling``. Repartitions first, as lattices cost far more than the scan."""
    repartitioned = token_counts.repartition(
        get_shuffle_parallelism(token_counts.sparkSession), "token"
    )
    return repartitioned.withColumn(
        "spelling",
        F.when(F.col("token") == END, END).otherwise(F.concat(F.lit(b" "), "token")),
    )


def _expected_counts(
    token_counts: DataFrame,
    get_trie: Callable[[], PieceTrie],
    log_probabilities: np.ndarray,
) -> np.ndarray:
    """Return each piece's expected count in the training rows (the E-step). Collects at most one row per piece."""

    def run_e_step(batches: Batches) -> Iterator[pa.RecordBatch]:
        expected = np.zeros(len(log_probabilities))
        for batch in slice_batches(batches, "spelling", WORD_BYTES_PER_LATTICE):
            lattice = get_trie().lattice(batch["spelling"])
            train_counts = batch["train_uses"].to_numpy()
            expected += lattice.expected_counts(log_probabilities, train_counts)
            expected[0] += train_counts[lattice.lengths == 0].sum()
        yield pa.record_batch(
            {"piece": np.flatnonzero(expected), "uses": expected[expected > 0]}
        )

    train_vocab = _with_token_bytes(token_counts.where("train_uses > 0")).select(
        "spelling", "train_uses"
    )
    piece_counts = (
        train_vocab.mapInArrow(run_e_step, "piece long, uses double")
        .groupBy("piece")
        .agg(F.sum("uses").alias("uses"))
    )
    collected = piece_counts.toArrow()
    return np.bincount(
        collected["piece"].to_numpy(),
        collected["uses"].to_numpy(),
        len(log_probabilities),
    )


def _score_tokens(
    token_counts: DataFrame,
    get_trie: Callable[[], PieceTrie],
    log_probabilities: np.ndarray,
) -> DataFrame:
    """Return each token's per-occurrence ``n_known``, ``log_counts`` and ``score``, keyed by `_token_key`."""

    def score_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "spelling", WORD_BYTES_PER_LATTICE):
            lattice = get_trie().lattice(batch["spelling"])
            marginals = np.where(
                lattice.lengths == 0,
                log_probabilities[0],
                lattice.log_marginals(log_probabilities),
            )
            yield batch.drop_columns("spelling").append_column(
                "score", pa.array(marginals / math.log(10))
            )

    scored = _with_token_bytes(token_counts).mapInArrow(
        score_partition, f"{token_counts.schema.toDDL()}, score double"
    )
    metric_exprs = (
        "CAST(train_uses > 0 AS INT) AS n_known",
        "log10(train_uses + 1) AS log_counts",
        "score",
    )
    return materialize(
        scored.withColumn("token", _token_key()).selectExpr(
            "token", "uses", *metric_exprs
        ),
        "token-scores",
    )


def _add_up_common(texts: DataFrame, common: pa.Table) -> DataFrame:
    """Sum each row's metrics over its common tokens and `END`, adding its unmatched ``rare`` words and a ``serial`` id."""
    get_lookup = cache_per_worker(
        texts.sparkSession, pa.Table.combine_chunks, common.sort_by("token")
    )

    def sum_common_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = _token_keys_arrow(_tokenize_batch(batch))
            lookup_indices = (
                pc.index_in(words.values, get_lookup()["token"].cast(pa.binary()))
                .fill_null(-1)
                .to_numpy()
            )
            row_indices, rare_words = words.owners, words.where(lookup_indices < 0)
            metrics = (np.append(get_lookup()[name].to_numpy(), 0) for name in SUMMED)
            n_known, log_counts, score = (
                np.bincount(row_indices, metric[lookup_indices], len(batch)) + metric[0]
                for metric in metrics
            )
            rare_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(rare_words.counts).astype(np.int32),
                rare_words.values,
            )
            columns = [
                words.counts + 1,
                n_known.astype(np.int64),
                log_counts,
                score,
                rare_lists,
            ]
            names = [
                "doc_id",
                "held_out",
                "n_tokens",
                "n_known",
                "log_counts",
                "score",
                "rare",
            ]
            yield pa.record_batch(
                [batch["doc_id"], batch["held_out"], *columns], names=names
            )

    partial_scores = texts.mapInArrow(sum_common_tokens, PARTLY_SCORED).withColumn(
        "serial", F.monotonically_increasing_id()
    )
    return materialize(partial_scores, "partly-scored")
