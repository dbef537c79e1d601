"""Tests for text statistics, the discriminant classifier and its accuracy on held-out labels."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from ledgerlift.llm import quality, queries
from ledgerlift.llm.quality import (
    STATISTICS,
    Moments,
    QualityModel,
    compute_text_statistics,
)
from tests.compare import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_docs_df,
    generate_text,
    read_table_rows,
)

# The synthetic low-quality documents are either all-caps text or a single repeated word.
HIGH_QUALITY_DOCS = [(n, generate_text(n, 20 + n)) for n in range(100, 160)]
LOW_QUALITY_DOCS = [
    (n, generate_text(n, 80).upper().replace(" ", "!! ")) for n in range(200, 210)
]
LOW_QUALITY_DOCS += [(n, "buy " * n) for n in range(210, 220)]
LABELS = [(n, 1) for n, _ in HIGH_QUALITY_DOCS] + [(n, 0) for n, _ in LOW_QUALITY_DOCS]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_statistics_match_hand_computed_values():
    rows = compute_text_statistics(
        pa.array(["go go", "go go go go\nA1, |", "", "| go go"])
    )
    ratios = [1 / 62] * 4 + [1 / 16, 1 / 16, 3 / 16, 1 / 16, 1 / 17]
    assert rows[1] == pytest.approx([np.log(16), np.log(62 / 16), *np.sqrt(ratios)])
    assert rows[2] == pytest.approx([np.log(10), np.log(5), *[0] * 9])


def test_scores_match_gaussian_posterior_with_shrinkage(spark):
    statistics = compute_text_statistics(
        pa.array([text for _, text in HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS])
    )
    classes = [
        statistics[len(HIGH_QUALITY_DOCS) :],
        statistics[: len(HIGH_QUALITY_DOCS)],
    ]
    pooled_cov = sum(np.cov(rows.T, bias=True) * len(rows) for rows in classes) / len(
        statistics
    )
    joint = []
    for rows in classes:
        class_weight = 0.7 * len(rows) / (len(rows) + len(STATISTICS))
        blended_cov = (
            class_weight * np.cov(rows.T, bias=True) + (1 - class_weight) * pooled_cov
        )
        covariance = 0.1 * blended_cov + 0.9 * np.diag(statistics.var(axis=0) + 1e-4)
        deviations = statistics - rows.mean(axis=0)
        mahalanobis_sq = np.einsum(
            "ij,jk,ik->i", deviations, np.linalg.inv(covariance), deviations
        )
        smoothed_prior = len(rows) + 1
        joint.append(
            smoothed_prior
            * np.exp(-mahalanobis_sq / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    noisy_labels = LABELS + LABELS[:5] + [(None, 1), (100, None), (101, 7), (999, 0)]
    docs = quality.compute_document_statistics(
        make_docs_df(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS)
    )
    model = quality.fit(docs, labels(spark, noisy_labels), pooling=0.3, shrinkage=0.9)
    assert model.probability(statistics) == pytest.approx(
        joint[1] / sum(joint), abs=1e-6
    )


def test_fits_with_one_example_per_class():
    rows = compute_text_statistics(
        pa.array([LOW_QUALITY_DOCS[0][1], HIGH_QUALITY_DOCS[0][1]])
    )
    zero_matrix = np.zeros((len(STATISTICS),) * 2)
    model = QualityModel.of(
        Moments(1, rows[0], zero_matrix), Moments(1, rows[1], zero_matrix), 0.05, 0.05
    )
    assert model.probability(rows).round().tolist() == [0, 1]


def test_scores_edge_case_rows_and_filters_by_threshold(spark):
    docs = make_docs_df(
        spark, EDGE_CASE_ROWS + HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS, True
    )
    scores = quality.score_quality(docs, labels(spark, LABELS))
    assert scores.filter("score BETWEEN 0 AND 1").count() == docs.count()
    filtered_df = quality.filter_by_quality(docs, labels(spark, LABELS), 0.3)
    ids = to_multiset(filtered_df.select("doc_id"))
    assert filtered_df.columns == docs.columns
    assert ids == to_multiset(scores.filter("score >= 0.3").select("doc_id"))
    assert all(ids[(doc_id,)] == label for doc_id, label in LABELS)


def test_empty_labels_give_neutral_scores_and_empty_input_returns_no_rows(spark):
    scores = quality.score_quality(
        make_docs_df(spark, LOW_QUALITY_DOCS), labels(spark, [])
    )
    assert to_multiset(scores.select("score")) == {(0.5,): len(LOW_QUALITY_DOCS)}
    assert quality.score_quality(
        make_docs_df(spark, []), labels(spark, LABELS)
    ).isEmpty()


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    true_labels = dict(read_table_rows(data_dir, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    training_ids = {
        row.doc_id for row in queries.training_labels(spark, data_dir).collect()
    }
    assert not training_ids & {row.doc_id for row in rows if row.held_out}
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions) > 0
