"""Test the compression classifier on held-out and edge-case rows, using synthetic insults."""

import zlib
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crewlens.llm import queries, toxicity
from crewlens.llm.batches import mix64, word_hashes
from crewlens.llm.toxicity import drop_toxic, fit_toxicity
from tests.llm.corpus import documents, make_edge_case_documents, prose
from tests.support import assert_same_rows, frame, rows

INSULTS = ["gruxface", "wazzock", "plonkhead", "чурбан"]
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng, vocabulary = Random(1), prose(0, 300).split()
    texts = [
        " ".join(
            rng.choices(vocabulary, k=60) + rng.choices(INSULTS, k=3 * (n % 4 == 0))
        )
        for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (200, 0),
    ]
    docs = documents([*texts, None, texts[4], "no id"], [*range(201), 4, None])
    return fit_toxicity(docs, frame(LABELS_SCHEMA, labels))


def spelled(words):
    """Return reference unigram and bigram hash codes, computed one word at a time."""
    hashes = [word_hashes(pa.array([word])) for word in words]
    codes = hashes[:1]
    for prev_hash, word_hash in pairwise(hashes):
        codes += [mix64(mix64(prev_hash) + word_hash), word_hash]
    return [code.tobytes() + mix64(code).tobytes()[:4] for code in codes]


def test_toxic_dictionary_improves_compression_only_for_toxic_text(model):
    clean_text = prose(0, 20)
    toxic_savings, clean_savings = model.dictionaries.savings(
        pa.array([f"plonkhead {clean_text}", clean_text])
    )
    assert toxic_savings > 0 == clean_savings


def test_cached_compressors_are_reused_and_give_same_savings(model, monkeypatch):
    texts = pa.array(
        [f"{prose(1, 700)} wazzock", "", "plonkhead gruxface", prose(0, 300)]
    )
    expected = [
        model.dictionaries.savings(texts[n : n + 1])[0] for n in range(len(texts))
    ]
    compressors = model.dictionaries.compressors()
    monkeypatch.setattr(toxicity, "_compressor", None)
    assert list(model.dictionaries.savings(texts, compressors)) == expected and any(
        expected
    )


def test_each_dictionary_is_trained_only_on_its_own_class(spark):
    def fit_dictionaries(toxic_seed, ordinary_seed):
        texts = [
            f"{prose([ordinary_seed, toxic_seed][n % 2], 30)} n{n}" for n in range(12)
        ]
        labels = frame(LABELS_SCHEMA, [(n, n % 2) for n in range(12)])
        return fit_toxicity(documents(texts), labels).dictionaries

    disjoint = fit_dictionaries(1, 2)
    overlapping = fit_dictionaries(1, 1)
    assert list(disjoint.toxic) == list(overlapping.toxic) and set(
        overlapping.toxic
    ) < set(overlapping.ordinary)
    assert disjoint.savings(pa.array([prose(1, 30)])) > 100


def test_detects_toxic_phrase_made_of_benign_words(spark):
    rng = Random(3)
    phrase = "go boil your own head".split()
    vocabulary = prose(0, 300).split()

    def make_text(is_toxic):
        words = rng.choices(vocabulary, k=80)
        for i, word in enumerate(phrase):
            words.insert(20 + i * (1 if is_toxic else 9), word)
        return " ".join(words)

    docs = documents([make_text(n % 4 == 0) for n in range(240)])
    fitted_model = fit_toxicity(
        docs, frame(LABELS_SCHEMA, [(n, int(n % 4 == 0)) for n in range(200)])
    )
    filtered = drop_toxic(docs.filter("doc_id >= 200"), fitted_model)
    assert {row["doc_id"] for row in rows(filtered)} == {
        n for n in range(200, 240) if n % 4
    }


def test_detects_toxicity_case_insensitively_and_at_end_of_long_text(spark, model):
    texts = [
        f"{prose(5, 50_000)} WAZZOCK, you (gruxface)! Чурбан.",
        "wazzock plonkhead wazzock",
    ]
    assert drop_toxic(documents(texts), model).isEmpty()


def test_isolated_toxic_words_are_not_flagged(spark, model):
    text = " wazzock ".join(prose(n, 300) for n in range(6))
    assert drop_toxic(documents([text, "wazzock", "wazzock"]), model).count() == 3


def test_scores_match_per_window_compression_reference(spark, model):
    rng = Random(2)
    words = [*prose(0, 300).split(), *prose(7, 100).split(), *INSULTS]
    texts = [" ".join(rng.choices(words, k=rng.randrange(600))) for _ in range(40)]
    toxic, ordinary = model.dictionaries.compressors()

    def reference_score(text):
        codes = spelled(text.split())
        starts = range(0, max(1, len(codes) - 200), 200)
        windows = [
            b"".join(codes[start : start + 400]) + toxicity._PADDING for start in starts
        ]
        savings = [
            len(ordinary.compress(window)) - len(toxic.compress(window))
            for window in windows
        ]
        return model.scores[
            min(8, max(0, *savings) // toxicity._THRESHOLDS[model.threshold])
        ]

    actual = dict(documents(texts).select("doc_id", model.score(spark)).collect())
    assert (
        actual == dict(enumerate(map(reference_score, texts)))
        and len(set(actual.values())) > 2
    )


def test_edge_case_rows_pass_through_unchanged(spark, model):
    ids, texts = make_edge_case_documents()
    docs = documents(texts, ids)
    assert_same_rows(rows(drop_toxic(docs, model)), rows(docs))
    assert drop_toxic(documents([]), model).isEmpty()


@pytest.mark.parametrize("label", [None, 1])
def test_score_is_constant_when_a_label_class_is_missing(spark, label):
    docs = documents([prose(n, 20) for n in range(9)])
    fitted_model = fit_toxicity(
        docs, frame(LABELS_SCHEMA, [(n, label) for n in range(9)])
    )
    assert {row[0] for row in docs.select(fitted_model.score(spark)).collect()} == {
        0.9 if label else 0
    }


def test_job_has_high_precision_and_recall_on_held_out_labels(spark, large_dir):
    labels = spark.read.parquet(f"{large_dir}/labels.parquet")
    scored = rows(queries.toxicity_scores(spark, large_dir).join(labels, "doc_id"))
    for row in scored:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    held_out = [row for row in scored if row["held_out"]]
    true_positives = sum(row["toxic"] and row["predicted"] for row in held_out)
    assert true_positives > 0.9 * sum(row["toxic"] for row in held_out)
    assert true_positives > 0.95 * sum(row["predicted"] for row in held_out)
    is_held_out = F.col("doc_id").isin([row["doc_id"] for row in held_out])
    assert queries.training_labels(spark, large_dir).filter(is_held_out).isEmpty()
