"""Store token ids as Parquet list columns, laid out for predicate pushdown and column pruning.

``tokens/`` has one file per shard, each a sorted range of ``doc_id``. Row groups and pages have a
configured size and include Parquet page indexes: a filter on ``doc_id`` skips to the matching
pages, and a query that omits ``token_ids`` never reads that column. ``shards/`` is written last
and records each shard's start offset in the global token stream.
"""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    size,
    spark_partition_id,
    xxhash64,
)

from ledgerlift.llm.batches import map_slices, select_text
from ledgerlift.llm.tokens import Vocabulary, checksums
from ledgerlift.operators.skew import position_block, running_totals

_TOKEN_SCHEMA = (
    "doc_id long, shard int, position long, n_tokens long, token_ids array<int>"
)
_SHARD_SCHEMA = "shard int, documents long, tokens long, first_token long"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet row group, page, encoding and compression settings.

    Dictionary encoding suits token ids from natural text, and bit-packs them to the minimum width
    needed for their row group. Delta encoding suits readers that cannot afford to load a
    dictionary page per seek. Metadata columns are always delta encoded.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 128
    compression: str = "zstd"

    def options(self) -> dict[str, str | int | bool]:
        """Return the Spark Parquet writer options for this layout."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": self.compression,
            "maxRecordsPerFile": 0,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


@dataclass(frozen=True)
class TokenStore:
    """A folder of tokenized documents."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        vocabulary: Vocabulary,
        layout: StorageLayout = StorageLayout(),
    ) -> "TokenStore":
        """Tokenize ``docs`` and write them to ``folder``, which must not already contain a store.

        A null or empty text is stored as just the end-of-text id, and long texts are not split
        across rows. Every row is stored: null ids sort first, and rows with the same id are ordered
        by text hash. Empty input produces an empty store.
        """
        store = cls(docs.sparkSession, folder)
        sort_keys = [col("doc_id"), xxhash64("text")]
        # The "copy" key is only a tiebreaker that lets duplicate rows be split across shards.
        shards = select_text(docs, spark_partition_id().alias("copy"))
        shards = shards.repartitionByRange(*sort_keys, "copy").sortWithinPartitions(
            *sort_keys
        )
        encoded = map_slices(
            shards.drop("copy"),
            lambda batch: {"token_ids": vocabulary.encode(batch["text"])},
            "doc_id long, token_ids array<int>",
        )
        encoded.select(
            "doc_id",
            spark_partition_id().alias("shard"),
            monotonically_increasing_id().alias("position"),
            size("token_ids").cast("long").alias("n_tokens"),
            "token_ids",
        ).write.options(**layout.options()).parquet(f"{folder}/tokens")

        sizes = store.documents().groupBy("shard")
        sizes = sizes.agg(
            count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
        )
        shard_index = _with_start_offset(sizes, "shard", "tokens").withColumnRenamed(
            "start", "first_token"
        )
        shard_index.write.parquet(f"{folder}/shards")
        return store

    def documents(self) -> DataFrame:
        """Read the stored documents; ``position`` is unique and monotonically increasing."""
        return self.spark.read.schema(_TOKEN_SCHEMA).parquet(f"{self.folder}/tokens")

    def shards(self) -> DataFrame:
        """Read each shard's ``documents`` and ``tokens`` counts and its ``first_token`` offset."""
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.folder}/shards")

    def index(self) -> DataFrame:
        """Return each document's global token offset, ``start``, without reading ``token_ids``."""
        return _with_start_offset(
            self.documents().drop("token_ids"), "position", "n_tokens"
        )

    def verify(self) -> DataFrame:
        """Read all token ids and return each document's ``start``, token count and checksum."""
        doc_stats = map_slices(
            self.documents().select("doc_id", "position", "token_ids"),
            lambda batch: {
                "n_tokens": batch["token_ids"].value_lengths(),
                "ids_crc32": checksums(batch["token_ids"]),
            },
            "doc_id long, position long, n_tokens long, ids_crc32 long",
            sized_by="token_ids",
        )
        offsets = self.index().select("position", "start").hint("merge")
        return doc_stats.join(offsets, "position").select(
            "doc_id", "start", "n_tokens", "ids_crc32"
        )

    def token_range(self, start: int, end: int) -> DataFrame:
        """Return the global token range ``[start, end)`` by document, reading only its shards."""
        matching_shards = self.shards().filter(
            f"first_token < {end} AND first_token + tokens > {start}"
        )
        min_shard, max_shard, base_offset = matching_shards.selectExpr(
            "min(shard)", "max(shard)", "min(first_token)"
        ).head()
        docs = self.documents().filter(col("shard").between(min_shard, max_shard))
        offsets = _with_start_offset(
            docs.select("position", "n_tokens"), "position", "n_tokens"
        )
        slice_bounds = offsets.selectExpr(
            "position",
            f"start + {base_offset or 0} AS origin",
            f"greatest(origin, {start}) AS low",
            f"least(origin + n_tokens, {end}) AS high",
        ).filter("low < high")
        return docs.join(slice_bounds, "position").selectExpr(
            "doc_id",
            "low AS start",
            "slice(token_ids, low - origin + 1, high - low) AS token_ids",
        )


def _with_start_offset(df: DataFrame, order_col: str, size_col: str) -> DataFrame:
    """Add ``start``, the sum of ``size_col`` over all rows with a lower ``order_col``."""
    single_group = df.withColumn("stream", lit(0))
    totals = running_totals(
        single_group, ["stream"], [order_col], position_block(order_col), end=size_col
    )
    return totals.select(*df.columns, (col("end") - col(size_col)).alias("start"))
