"""Score document quality with regularised quadratic discriminant analysis (QDA).

Each class is modelled as a Gaussian over a few language-independent text statistics. Good text is
homogeneous while junk varies widely, which per-class covariances capture. Each covariance is
shrunk towards the pooled covariance and then towards a diagonal target, following Friedman,
"Regularized Discriminant Analysis" (1989).
"""

from dataclasses import dataclass
from functools import cache
from itertools import combinations_with_replacement
from typing import NamedTuple
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgerlift.llm.batches import (
    as_list,
    code_points,
    map_text_column,
    map_slices,
    sizes_to_offsets,
    segment_sums,
    split_words,
    select_text,
)
from ledgerlift.storage import stage

STATISTICS = (
    "words",
    "word_length",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "words_without_letters",
    "words_with_symbols",
    "stutters",
    "repeated_triples",
    "line_breaks",
)

# Smooth the ratios as if each text had this many extra typical words, to stabilise short texts.
_PADDING_WORDS = 10
_WORD_LENGTH = 5

_PUNCTUATION = ".,;:?'\"()-’“”«»¿。、，"
_SMALL, _CAPITAL, _DIGIT, _MARK, _SYMBOL = range(5)


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a character class lookup table for the Basic Multilingual Plane.

    Higher code points are clipped to the last entry, which is classed as a symbol.
    """
    by_category = {"Lu": _CAPITAL, "L": _SMALL, "M": _SMALL, "N": _DIGIT, "Z": _MARK}
    categories = (category(chr(code_point)) for code_point in range(1 << 16))
    char_classes = np.array(
        [by_category.get(c, by_category.get(c[0], _SYMBOL)) for c in categories],
        np.uint8,
    )
    char_classes[code_points(_PUNCTUATION)] = _MARK
    return char_classes


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text: log-scaled sizes and square roots of ratios."""
    unique_words, word_ids, offsets = split_words(texts)
    n_words = np.diff(offsets)
    doc_index = np.repeat(np.arange(len(texts)), n_words)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return segment_sums(word_values.astype(np.int32).take(word_ids), offsets)

    lengths = pc.utf8_length(unique_words).to_numpy()
    char_classes = _build_char_class_table().take(
        code_points("".join(as_list(unique_words))), mode="clip"
    )
    bin_index = np.repeat(np.arange(len(unique_words)) * 5, lengths) + char_classes
    class_counts = (
        np.bincount(bin_index, minlength=5 * len(unique_words)).reshape(-1, 5).T
    )

    adjacent_repeat_docs = doc_index[1:][
        (word_ids[1:] == word_ids[:-1]) & (doc_index[1:] == doc_index[:-1])
    ]
    trigrams = np.zeros(max(len(word_ids) - 2, 0), np.uint64)
    for shift in range(3):
        trigrams += word_ids[shift : shift + len(trigrams)].astype(np.uint64)
        trigrams *= np.uint64(0x9E3779B97F4A7C15)
    trigrams = (trigrams >> 24) | (doc_index[2:].astype(np.uint64) << 40)
    trigrams = np.sort(trigrams[doc_index[2:] == doc_index[:-2]])
    trigram_repeat_docs = (trigrams[1:][trigrams[1:] == trigrams[:-1]] >> 40).astype(
        np.int64
    )

    padded_words = n_words + _PADDING_WORDS
    padded_chars = sum_per_text(lengths) + _PADDING_WORDS * _WORD_LENGTH
    line_breaks = np.array([text.count("\n") for text in as_list(texts)])
    ratios = [
        *(
            sum_per_text(class_counts[c]) / padded_chars
            for c in (_CAPITAL, _DIGIT, _MARK, _SYMBOL)
        ),
        sum_per_text(
            class_counts[_SMALL] + class_counts[_CAPITAL] + class_counts[_DIGIT] == 0
        )
        / padded_words,
        sum_per_text(class_counts[_SYMBOL] > 0) / padded_words,
        np.bincount(adjacent_repeat_docs, minlength=len(texts)) / padded_words,
        np.bincount(trigram_repeat_docs, minlength=len(texts)) / padded_words,
        line_breaks / (line_breaks + padded_words),
    ]
    return np.column_stack(
        [np.log(padded_words), np.log(padded_chars / padded_words), *np.sqrt(ratios)]
    )


class Moments(NamedTuple):
    """The sample count, mean and covariance of one class."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray


class _Gaussian(NamedTuple):
    """A class-conditional density with a precomputed inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitener: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        mahalanobis = np.square((features - self.mean) @ self.whitener.T).sum(axis=1)
        return np.log(np.diag(self.whitener)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """A QDA classifier: the prior log odds of good text, and the junk and good class densities."""

    prior: float
    classes: tuple[_Gaussian, ...] = ()

    @classmethod
    def of(
        cls, junk: Moments, good: Moments, pooling: float, shrinkage: float
    ) -> "QualityModel":
        """Build a model from class moments, using only the smoothed prior if a class is empty."""
        prior = float(np.log((good.count + 1) / (junk.count + 1)))
        if not (junk.count and good.count):
            return cls(prior)
        junk_ratio = junk.count / (junk.count + good.count)
        pooled = junk_ratio * junk.covariance + (1 - junk_ratio) * good.covariance
        total_variance = np.diag(pooled) + junk_ratio * (1 - junk_ratio) * np.square(
            good.mean - junk.mean
        )
        shrinkage_target = np.diag(total_variance + 1e-4)

        def build_density(moments: Moments) -> _Gaussian:
            # Classes with few examples rely more on the pooled covariance.
            class_weight = (
                (1 - pooling) * moments.count / (moments.count + len(STATISTICS))
            )
            blended = class_weight * moments.covariance + (1 - class_weight) * pooled
            factor = np.linalg.cholesky(
                (1 - shrinkage) * blended + shrinkage * shrinkage_target
            )
            return _Gaussian(moments.mean, np.linalg.inv(factor))

        return cls(prior, (build_density(junk), build_density(good)))

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of statistics."""
        log_odds = np.full(len(statistics), self.prior)
        if self.classes:
            junk, good = self.classes
            log_odds += good.log_density(statistics) - junk.log_density(statistics)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, spark: SparkSession) -> Column:
        """Return a column expression for the probability that each row's ``text`` is good."""
        return map_text_column(
            spark,
            lambda texts: self.probability(compute_text_statistics(texts)),
            "double",
        )


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``statistics`` feature array for each row."""

    def compute_batch(batch: pa.RecordBatch) -> dict:
        features = compute_text_statistics(batch["text"])
        offsets = sizes_to_offsets(np.full(len(features), len(STATISTICS)))
        return {"statistics": pa.ListArray.from_arrays(offsets, features.ravel())}

    return map_slices(
        select_text(docs), compute_batch, "doc_id long, statistics array<double>"
    )


def fit(
    statistics: DataFrame,
    labels: DataFrame,
    pooling: float = 0.05,
    shrinkage: float = 0.05,
) -> QualityModel:
    """Fit a quality model on all labelled rows of ``statistics``.

    The moments are aggregated in Spark, so only one row per class is collected to the driver.

    Args:
        statistics: the output of ``compute_document_statistics``.
        labels: rows of ``doc_id`` and ``quality``, 1 for good and 0 for junk. Other values and
            nulls are ignored. Labels are deduplicated, and a document with conflicting labels
            counts towards both classes.
        pooling: the weight of the pooled covariance in each class covariance.
        shrinkage: the weight of the diagonal target, which is scaled by each statistic's variance.
            Must be positive.
    """
    valid_labels = (
        labels.select("doc_id", "quality").filter("quality IN (0, 1)").distinct()
    )
    n_features = len(STATISTICS)
    pairs = list(combinations_with_replacement(range(n_features), 2))
    means = ", ".join(f"avg(statistics[{i}])" for i in range(n_features))
    products = ", ".join(f"avg(statistics[{i}] * statistics[{j}])" for i, j in pairs)
    agg_exprs = (
        expr(sql) for sql in ("count(*)", f"array({means})", f"array({products})")
    )
    class_rows = (
        statistics.join(valid_labels.hint("merge"), "doc_id")
        .groupBy("quality")
        .agg(*agg_exprs)
        .collect()
    )

    moments = [Moments(0, np.zeros(n_features), np.zeros((n_features, n_features)))] * 2
    for label, count, mean, mean_products in class_rows:
        second_moment = np.zeros((n_features, n_features))
        rows, columns = zip(*pairs)
        second_moment[rows, columns] = second_moment[columns, rows] = mean_products
        moments[int(label)] = Moments(
            count, np.array(mean), second_moment - np.outer(mean, mean)
        )
    return QualityModel.of(*moments, pooling, shrinkage)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on ``labels`` and return ``doc_id`` and ``score`` for every row, reading texts once.

    Null text is scored as empty text. Rows with a null ID are unlabelled but still scored.
    Duplicate rows are kept for both training and scoring. Empty input returns no rows.
    """
    statistics = stage(compute_document_statistics(docs))
    model = fit(statistics, labels)

    def score_batch(batch: pa.RecordBatch) -> dict:
        features = batch["statistics"].flatten().to_numpy().reshape(len(batch), -1)
        return {"score": model.probability(features)}

    return map_slices(
        statistics, score_batch, "doc_id long, score double", sized_by="statistics"
    )


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, threshold: float
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose quality score is at least ``threshold``.

    The statistics are recomputed for filtering, which is cheaper than shuffling the texts.
    """
    model = fit(compute_document_statistics(docs), labels)
    return docs.filter(model.score(docs.sparkSession) >= threshold)
