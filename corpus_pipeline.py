"""Turn a raw corpus into packed training sequences in five stages.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages
except the last preserve their input columns. Every stage accepts an empty DataFrame, and text is
never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from ledgerlift.llm import decontamination, packing, pii, quality, queries, simhash
from ledgerlift.storage import create_working_folder, stage


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. Null text is treated as empty."""
    labels = queries.training_labels(spark, sf_dir)
    return quality.filter_by_quality(docs, labels, queries.QUALITY_THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate to the lowest ID per SimHash cluster. Null and empty texts share a cluster."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_distance=3)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with no words are kept."""
    return decontamination.drop_contaminated(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in every row and recompute ``n_chars`` if present. Null text stays null."""
    masked_df = pii.mask_pii(docs, pii.train_tagger(docs))
    if "n_chars" not in docs.columns:
        return masked_df
    length = F.length("text").try_cast(docs.schema["n_chars"].dataType)
    return masked_df.withColumn("n_chars", coalesce(length, "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per chunk with its token IDs and position.

    Null text produces only the end-of-document token.
    """
    return packing.pack_documents(docs, queries.load_vocabulary())


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_text),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each output as Parquet on shared storage."""
    working_dir = create_working_folder(spark, "corpus")
    docs = queries.read(spark, sf_dir)
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), f"{working_dir}/{name}")
    return docs
