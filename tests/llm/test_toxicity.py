import math
import random
import string

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from shelflens.llm import text_cnn
from shelflens.llm.toxicity import (
    calibrate_thresholds,
    drop_toxic,
    flag_toxic,
    split_labels,
    train_classifier,
)
from tests.llm.samples import (
    document,
    frame,
    make_edge_case_documents,
    add_passthrough_columns,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows, columns, rows_of, collect_sorted

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
# Synthetic placeholders for toxic words.
INSULTS = ["grobnik", "snarfle", "zibwit", "blatherskite", "fopdoodle"]


def inject_insults(text, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(3):
        words.insert(rng.randint(0, len(words)), rng.choice(INSULTS))
    return " ".join(words)


ROWS = [
    document(
        n,
        (
            inject_insults(generate_text(n % 200, n), n)
            if n % 7 == 0
            else generate_text(n % 200, n)
        ),
        lang=["en", "de", None][n % 3],
    )
    for n in range(900)
]


@pytest.fixture(scope="module")
def labels(spark):
    valid_labels = [(n, int(n % 7 == 0)) for n in range(600)]
    edge_cases = [(None, 1), (700, None), (0, 0), (7, 1), (10**9, 1)]
    return frame(
        spark,
        [dict(zip(LABEL_SCHEMA.names, label)) for label in valid_labels + edge_cases],
        LABEL_SCHEMA,
    )


@pytest.fixture(scope="module")
def classifier(spark, labels):
    return train_classifier(frame(spark, ROWS), labels)


def test_held_out_documents_are_classified_correctly(spark, classifier, labels):
    flags = flag_toxic(frame(spark, ROWS), classifier, labels).where("doc_id >= 600")
    assert collect_sorted(flags.where("rejected"), "doc_id") == [
        n for n in range(600, 900) if n % 7 == 0
    ]


def test_keeps_edge_cases_and_detects_toxicity_at_end_of_long_text(
    spark, classifier, labels
):
    toxic_rows = [
        document(-8, generate_text(40_000, "long") + " Grobnik, zibwit!"),
        document(None, "snarfle grobnik", lang=None),
    ]
    docs = frame(spark, make_edge_case_documents() + toxic_rows * 2)
    flags = rows_of(flag_toxic(docs, classifier, labels))
    assert len(flags) == docs.count() and all(0 <= row["score"] <= 1 for row in flags)
    assert_same_rows(
        drop_toxic(docs, classifier, labels),
        add_passthrough_columns(make_edge_case_documents()),
    )


def test_scores_are_independent_of_batching_and_step_size(classifier, monkeypatch):
    texts = [
        "",
        "grobnik",
        generate_text(30, 1),
        "",
        inject_insults(generate_text(30, 2), 2),
        "ka",
    ]
    unbatched = [
        classifier.probabilities(text_cnn.hash_texts(pa.array([text])))[0]
        for text in texts
    ]
    for step in (1, 7, 1000):
        monkeypatch.setattr(text_cnn, "WINDOWS_PER_STEP", step)
        assert classifier.probabilities(
            text_cnn.hash_texts(pa.array(texts))
        ) == pytest.approx(unbatched, abs=1e-5)


def compute_reference_score(model, text):
    def embed(buckets):
        embedding = [
            sum(float(model.embeddings[bucket, channel]) for bucket in buckets)
            for channel in range(5)
        ]
        return [float(model.evidence[bucket]) for bucket in buckets] + embedding

    def hash_to_buckets(word):
        normalized = word.strip(string.punctuation).lower()
        word_hash, *prefix_hashes = (
            xxh3_64_intdigest(form.encode())
            for form in (normalized, *(f"{normalized[:n]} {n}" for n in (3, 5, 7)))
        )
        return [
            hashed % (2**20 - 1) + 1
            for hashed in (word_hash, word_hash >> 32, *prefix_hashes)
        ]

    vectors = [embed(hash_to_buckets(word)) for word in words_of(text)] + [
        embed([0] * 5)
    ] * 3
    logit = float(model.bias[0])
    for filter_idx, width in enumerate([1] * 8 + [2] * 8 + [3] * 8):
        responses = [
            sum(
                math.sumprod(
                    model.filters[offset, filter_idx].tolist(), vectors[start + offset]
                )
                for offset in range(width)
            )
            for start in range(len(vectors) - 2)
        ]
        top_activations = [
            max(response + float(model.filter_bias[filter_idx]), 0)
            for response in sorted(responses)[-3:]
        ]
        logit += float(model.weights[filter_idx]) * sum(top_activations) / 3
    return 1 / (1 + math.exp(-logit))


def test_scores_match_reference_forward_pass(spark, classifier, labels):
    scaled_model = classifier._replace(weights=classifier.weights / 20)
    texts = [
        None,
        "",
        "ka",
        "GROBNIK, (zibwit)!",
        "Größe\t… é",
        *(row["text"] for row in ROWS[600:640]),
    ]
    flags = flag_toxic(
        frame(spark, [document(*item) for item in enumerate(texts)]),
        scaled_model,
        labels,
    )
    scores = [score for _, score in collect_sorted(flags, "doc_id", "score")]
    assert scores == pytest.approx(
        [compute_reference_score(scaled_model, text) for text in texts], rel=1e-4
    )
    assert max(scores) > 1.2 * min(scores)


def test_wide_filters_learn_word_order():
    toxic = np.arange(1200) % 2
    texts = [
        f"{generate_text(4, n)} {'get lost' if label else 'lost get'} {generate_text(4, -n)}"
        for n, label in enumerate(toxic)
    ]
    hashed = text_cnn.hash_texts(pa.array(texts))
    model = text_cnn.train(hashed.take(np.arange(1000)), toxic[:1000])
    assert np.mean((model.probabilities(hashed) >= 0.5)[1000:] == toxic[1000:]) > 0.95


def test_weak_signals_accumulate_across_distant_positions():
    toxic = np.arange(1200) % 2
    word_lists = [
        ["grobnik"] * n_insults + generate_text(30 - n_insults, n).split()
        for n, n_insults in enumerate(1 + 2 * toxic)
    ]
    hashed = text_cnn.hash_texts(
        pa.array(
            [
                " ".join(random.Random(n).sample(words, 30))
                for n, words in enumerate(word_lists)
            ]
        )
    )
    model = text_cnn.train(hashed.take(np.arange(1000)), toxic[:1000])
    assert np.mean((model.probabilities(hashed) >= 0.5)[1000:] == toxic[1000:]) > 0.95


def test_gradients_match_finite_differences(classifier):
    model = text_cnn.TextCnn(*(field.astype(float) for field in classifier))
    model.weights[:] /= 20
    texts = text_cnn.hash_texts(
        pa.array(
            [inject_insults(generate_text(30, 1), 1), generate_text(30, 2), "zibwit"]
        )
    )
    toxic = np.array([0, 1, 0])

    def loss(name, delta):
        probs = model._replace(**{name: getattr(model, name) + delta}).probabilities(
            texts
        )
        return -np.log(np.where(toxic, probs, 1 - probs)).mean()

    gradients, _ = model.gradients(texts, model.evidence[texts.buckets()], toxic)
    for name, gradient in zip(("filters", "filter_bias", "weights", "bias"), gradients):
        step = 1e-4 * gradient / np.linalg.norm(gradient)
        assert (loss(name, step) - loss(name, -step)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=0.02
        )


def test_calibration_picks_optimal_threshold_closest_to_half_per_language(spark):
    groups = [
        ("de", 0.1, 0.305, 20),
        (None, 0.7, 0.9, 20),
        ("en", 0.1, 0.9, 20),
        ("fr", 0.1, 0.2, 19),
    ]
    rows = [
        (lang, *pair)
        for lang, *scores, count in groups
        for pair in enumerate(scores)
        for _ in range(count)
    ]
    langs, toxic, scores = zip(*rows)
    df = columns(spark, doc_id=range(len(rows)), lang=langs, score=scores, toxic=toxic)
    thresholds = calibrate_thresholds(df.drop("toxic"), df.select("doc_id", "toxic"))
    assert collect_sorted(thresholds, "lang", "threshold") == [
        ("de", 0.3),
        ("en", 0.5),
        (None, 0.71),
    ]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, labels):
    first, second = (
        train_classifier(frame(spark, rows), labels, 100, 9000)
        for rows in (ROWS, ROWS[::-1] * 2)
    )
    assert all((left == right).all() for left, right in zip(first, second))
    assert 0 < np.count_nonzero(first.evidence) < 9000 / 2


def test_oversized_texts_do_not_displace_other_training_samples(
    spark, labels, classifier
):
    oversized = [document(n, "zibwit " * 300_000) for n in range(1000, 1005)]
    extended_labels = labels.select(*LABEL_SCHEMA.names).union(
        columns(spark, doc_id=range(1000, 1005), toxic=[1] * 5)
    )
    trained = train_classifier(
        frame(spark, ROWS + oversized), extended_labels, sample_bytes=4_000_000
    )
    assert all(
        (actual == expected).all() for actual, expected in zip(trained, classifier)
    )
    with pytest.raises(ValueError, match="Every text labelled 1 is over"):
        train_classifier(
            frame(spark, [ROWS[1], *oversized]), extended_labels, sample_bytes=4_000_000
        )


def test_calibration_labels_are_held_out_only_for_languages_with_enough_data(spark):
    df = spark.range(2100).selectExpr(
        "id AS doc_id", "id % 2 AS toxic", "if(id < 100, 'rare', NULL) AS lang"
    )
    train_ids, calibration_ids = (
        collect_sorted(split, "doc_id") for split in split_labels(df, df)
    )
    assert sorted(train_ids + calibration_ids) == list(range(2100))
    assert min(calibration_ids) >= 100 and len(calibration_ids) == pytest.approx(
        2000 / 8, rel=0.2
    )


def test_rejects_nothing_without_labels_or_rows(spark):
    empty_labels = frame(spark, [], LABEL_SCHEMA)
    untrained = train_classifier(frame(spark, []), empty_labels)
    assert drop_toxic(frame(spark, ROWS[:20]), untrained, empty_labels).count() == 20
    assert flag_toxic(frame(spark, []), untrained, empty_labels).count() == 0
