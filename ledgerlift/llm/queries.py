"""Queries that run each operator with production settings over a full corpus directory.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality) and ``benchmark``
(item_id, text), each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from ledgerlift.llm import (
    decontamination,
    language_model,
    packing,
    pii,
    quality,
    simhash,
    substring_dedup,
)
from ledgerlift.llm.pii_rules import STRICT_KINDS
from ledgerlift.llm.token_store import TokenStore
from ledgerlift.llm.tokens import Vocabulary
from ledgerlift.sources.tables import table_path
from ledgerlift.storage import create_working_folder

QUALITY_THRESHOLD = 0.3


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(table_path(data_dir, table))


def load_vocabulary() -> Vocabulary:
    """Load the vocabulary used to tokenize training data."""
    return Vocabulary.named("word_bpe_49k.json", end_id=1)


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality labels, excluding the 20% held out for evaluation."""
    return read(spark, data_dir, "labels").filter(_fold_id(5) != 0)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen earlier in the corpus and report the removals per document."""
    return substring_dedup.deduplicate_passages(read(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return the position of each piece."""
    return packing.pack_documents(
        read(spark, data_dir), load_vocabulary(), with_ids=False
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination and summarise the matching items."""
    benchmark = read(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        read(spark, data_dir), benchmark
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "array_join(transform(spans, s -> concat_ws(':', s.start, s.end)), ',') AS spans",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token IDs to Parquet and return a per-document summary of the written files."""
    output_dir = create_working_folder(spark, "tokens")
    return TokenStore.write(
        read(spark, data_dir), output_dir, load_vocabulary()
    ).verify()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets ``QUALITY_THRESHOLD``."""
    scores = quality.score_quality(
        read(spark, data_dir), training_labels(spark, data_dir)
    )
    return scores.select(
        "doc_id",
        _fold_id(5).eqNullSafe(0).alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.find_near_duplicate_groups(read(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability under a model trained on six of seven folds."""
    return language_model.score_documents(
        read(spark, data_dir), held_out=_fold_id(7) == 2
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the strict matches."""

    def serialize_spans(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    docs = read(spark, data_dir)
    detections = pii.detect_pii(docs, pii.train_tagger(docs))
    return detections.selectExpr(
        "*", "filter(spans, s -> s.strict) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{k}'))) AS n_{k}"
            for k in STRICT_KINDS
        ),
        f"sha2({serialize_spans('base')}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )
