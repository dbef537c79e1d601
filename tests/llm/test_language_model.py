"""Test the language model's token counts, probability normalisation, gradients and context use."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from ledgerlift.llm import queries
from ledgerlift.llm.language_model import ModelConfig, hash_suffixes, score_documents
from ledgerlift.llm.log_bilinear import LogBilinear, build_contexts
from tests.llm.corpus import EDGE_CASE_ROWS, make_docs_df, read_table_rows

SMALL_SETTINGS = ModelConfig(own_units=20, common_words=300, shard_tokens=10_000)


def tokens(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def assert_counts_and_scores(result, rows, is_held_out):
    counts = Counter(
        token for n, text in rows if not is_held_out(n) for token in tokens(text)
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        (
            (
                n,
                is_held_out(n),
                len(doc_tokens),
                sum(token in counts for token in doc_tokens),
                counts.total(),
            ),
            sum(
                math.log10((counts[token] + 1) / smoothed_total) for token in doc_tokens
            ),
        )
        for n, doc_tokens in ((n, tokens(text)) for n, text in rows)
    ]
    actual = [(row[:5], row.base_score) for row in result]
    assert Counter(key for key, _ in actual) == Counter(key for key, _ in expected)
    assert all(
        (key, pytest.approx(base_score)) in actual for key, base_score in expected
    )
    assert all(-math.inf < row.score < 0 for row in result)


def make_random_model(vocab_size):
    model = LogBilinear.untrained(np.arange(1, vocab_size + 1), context=2, dimensions=3)
    return model.with_flat(np.random.default_rng(1).normal(size=len(model.flat())))


def test_contexts_do_not_cross_document_boundaries():
    contexts = build_contexts(np.array([5, 6, 7, 8, 9]), np.array([0, 3, 5]), 2)
    assert contexts.tolist() == [[0, 5, 6, 0, 8], [0, 0, 5, 0, 0]]


def test_conditional_probabilities_sum_to_one():
    units = np.array([[3, 5, unit] for unit in range(7)]).ravel()
    probabilities = np.exp(
        make_random_model(7).log_probabilities(units, np.arange(0, 22, 3))
    )
    assert probabilities[2::3].sum() == pytest.approx(1, abs=1e-5)


def test_gradients_match_finite_differences_of_contrastive_loss():
    model = make_random_model(6)
    rng = np.random.default_rng(2)
    model.weights = {
        name: values.astype(float) for name, values in model.weights.items()
    }
    contexts = rng.integers(6, size=(2, 9))
    targets = rng.integers(6, size=9)
    noise = rng.integers(6, size=(3, 4))

    def compute_loss():
        w = model.weights
        predicted = sum(
            matrix @ w["input"][:, row] for matrix, row in zip(w["position"], contexts)
        )
        logits = predicted.T @ w["output"] + w["bias"] - np.log(4)
        target_loss = np.logaddexp(0, -logits[np.arange(9), targets])
        noise_loss = np.logaddexp(
            0, np.take_along_axis(logits, noise.repeat(3, axis=0), axis=1)
        )
        return (target_loss.sum() + noise_loss.sum()) / 9

    for name, gradient in model.gradients(contexts, targets, noise).items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        initial_loss = compute_loss()
        model.weights[name] += step
        assert compute_loss() - initial_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_first_token_probabilities_sum_to_one(spark):
    # In an untrained model, the end-of-sequence probability is the same after every word.
    words = [f"w{n}{n % 3}x" for n in range(40)]
    oov_words = [f"?{chr(i)}{chr(j)}" for i in range(91, 127) for j in range(91, 127)]
    oov_representatives = dict(
        zip(hash_suffixes(pa.array(oov_words)), oov_words)
    ).values()
    rows = [
        (
            0,
            " ".join(
                word for n, word in enumerate(words) for _ in range(1 + 60 // (n + 1))
            ),
        )
    ]
    rows += [(1, ""), *((2, word) for word in [*words, *oov_representatives])]
    config = ModelConfig(own_units=3, common_words=15, rate=0)
    result = score_documents(
        make_docs_df(spark, rows), col("doc_id") > 0, config
    ).collect()
    (eos_prob,) = (10**row.score for row in result if row.doc_id == 1)
    assert eos_prob + sum(
        10**row.score / eos_prob for row in result if row.doc_id > 1
    ) == pytest.approx(1)


def test_model_learns_word_order(spark):
    rng = random.Random(3)

    def make_sequence():
        start = rng.randrange(12)
        return [f"w{(start + step) % 12}" for step in range(400)]

    rows = [(n, " ".join(make_sequence())) for n in range(1500)]
    rows += [
        (-1, " ".join(make_sequence())),
        (-2, " ".join(rng.sample(make_sequence(), 400))),
    ]
    scores = score_documents(make_docs_df(spark, rows), col("doc_id") < 0)
    shuffled, ordered = scores.filter("held_out").orderBy("doc_id").collect()
    assert (
        shuffled.score < shuffled.base_score and ordered.score > ordered.base_score / 2
    )


def test_scores_edge_case_rows(spark):
    result = score_documents(
        make_docs_df(spark, EDGE_CASE_ROWS, True),
        col("doc_id").isin(2, 8),
        SMALL_SETTINGS,
    )
    assert_counts_and_scores(
        result.collect(), EDGE_CASE_ROWS, lambda doc_id: doc_id in (2, 8)
    )


def test_empty_training_set_or_corpus(spark):
    result = score_documents(
        make_docs_df(spark, EDGE_CASE_ROWS[:6]), lit(True), SMALL_SETTINGS
    )
    assert_counts_and_scores(result.collect(), EDGE_CASE_ROWS[:6], lambda _: True)
    assert score_documents(make_docs_df(spark, [])).isEmpty()


def test_sample_corpus_matches_reference_and_beats_baseline(spark, sample_dir):
    result = queries.language_model_scores(spark, sample_dir).collect()
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    assert_counts_and_scores(
        result, rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    assert sum(row.score - row.base_score for row in result if row.held_out) > 0


def test_context_improves_held_out_score(spark, data_root):
    docs = queries.read(spark, str(data_root / "sf0.01"))
    held_out = col("doc_id") % 7 == 0

    def score_per_token(config):
        scores = score_documents(docs, held_out, config).filter("held_out")
        return scores.selectExpr("sum(score) / sum(n_tokens)").head()[0]

    assert score_per_token(ModelConfig()) > score_per_token(ModelConfig(rate=0)) + 0.1
