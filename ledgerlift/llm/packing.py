"""Pack documents into fixed-length training sequences, splitting only oversized documents.

Spark builds a histogram of piece lengths, ``bin_plan`` bin-packs it, and each piece is assigned a
slot by its rank among pieces of the same length. Packing is therefore global, with no efficiency
lost to sharding, while the histogram has at most one row per possible length.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    flatten,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from ledgerlift.llm.batches import map_slices, sizes_to_offsets, select_text
from ledgerlift.llm.bin_plan import BinPattern, plan_bins
from ledgerlift.llm.tokens import Vocabulary, checksums
from ledgerlift.operators.skew import running_totals
from ledgerlift.storage import stage
from ledgerlift.workers import ship_package

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, with_ids: bool
) -> DataFrame:
    """Tokenize each document into pieces of ``capacity`` tokens; the last piece may be shorter."""

    def split_batch(batch: pa.RecordBatch) -> dict:
        token_ids = vocabulary.encode(batch["text"])
        offsets = token_ids.offsets.to_numpy()
        piece_counts = -(-np.diff(offsets) // capacity)
        doc_index = np.repeat(np.arange(len(piece_counts)), piece_counts)
        piece_index = (
            np.arange(len(doc_index)) - sizes_to_offsets(piece_counts)[doc_index]
        )
        bounds = np.append(offsets[doc_index] + piece_index * capacity, offsets[-1])
        pieces = pa.ListArray.from_arrays(bounds, token_ids.values)
        return {
            "doc_id": batch["doc_id"].take(doc_index),
            "piece": piece_index,
            "start": piece_index * capacity,
            "length": np.diff(bounds),
            "ids_crc32": checksums(pieces),
            "token_ids": pieces,
        }

    return map_slices(
        select_text(docs),
        split_batch,
        f"{_PIECE_SCHEMA}, token_ids array<int>" if with_ids else _PIECE_SCHEMA,
    )


class _Slots(NamedTuple):
    """The packing plan as runs of slots sorted by length, for lookup by piece length and rank."""

    first_of_length: np.ndarray
    first_of_run: np.ndarray
    per_sequence: np.ndarray
    first_sequence: np.ndarray
    first_offset: np.ndarray

    @classmethod
    def of(cls, plan: list[BinPattern], capacity: int) -> "_Slots":
        runs, sequence_id = [], 0
        for pattern in plan:
            offset = 0
            for length, per_bin in pattern.content:
                runs.append(
                    (length, pattern.count * per_bin, per_bin, sequence_id, offset)
                )
                offset += length * per_bin
            sequence_id += pattern.count
        lengths, slot_counts, *rest = np.array(sorted(runs), np.int64).reshape(-1, 5).T
        run_starts = sizes_to_offsets(slot_counts)
        return cls(
            run_starts[np.searchsorted(lengths, np.arange(capacity + 1))],
            run_starts,
            *rest,
        )

    def locate(
        self, length: np.ndarray, rank: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's sequence ID and offset, given its length and 1-based rank."""
        slot = self.first_of_length[length] + rank - 1
        run = np.searchsorted(self.first_of_run, slot, "right") - 1
        sequence_index, position = np.divmod(
            slot - self.first_of_run[run], self.per_sequence[run]
        )
        return (
            self.first_sequence[run] + sequence_index,
            self.first_offset[run] + position * length,
        )


def assign_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``split_into_pieces``."""
    spark = pieces.sparkSession
    ship_package(spark)
    numbered = stage(pieces.withColumn("row", monotonically_increasing_id()))
    histogram = dict(numbered.groupBy("length").count().collect())
    slots = spark.sparkContext.broadcast(
        _Slots.of(plan_bins(histogram, capacity), capacity)
    )

    @arrow_udf("sequence_id long, offset long")
    def locate_slot(length: pa.Array, rank: pa.Array) -> pa.Array:
        locations = slots.value.locate(length.to_numpy(), rank.to_numpy())
        return pa.StructArray.from_arrays(locations, ["sequence_id", "offset"])

    order_by = ["doc_id", "piece", "ids_crc32", "row"]
    ranked = running_totals(
        numbered.select("length", *order_by), ["length"], order_by, rank="1"
    )
    assignments = ranked.select(
        "row", locate_slot("length", "rank").alias("place")
    ).select("row", "place.*")
    return numbered.join(assignments.hint("merge"), "row").drop("row")


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 4096, with_ids: bool = True
) -> DataFrame:
    """Return one row per piece, with its position in a sequence of at most ``capacity`` tokens.

    The columns are ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document),
    ``length``, ``ids_crc32``, ``token_ids`` if ``with_ids``, ``sequence_id`` and ``offset``.

    Null or empty text yields one piece containing the end token. Every row is packed, including
    duplicates and rows with a null ID. Pieces of equal length are assigned in ``doc_id`` order,
    so the result does not depend on partitioning. Empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    return assign_sequences(
        split_into_pieces(docs, vocabulary, capacity, with_ids), capacity
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return each sequence's ``token_ids``, with the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            flatten("parts.token_ids").alias("token_ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
