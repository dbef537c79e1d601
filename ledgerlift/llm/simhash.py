"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

By the pigeonhole principle, two fingerprints at most k bits apart match in at least one of k + 1
blocks. Fingerprints are therefore bucketed once per block and compared only within a bucket. An
oversized bucket, caused by a large corpus or many near-duplicates, is split the same way: the bits
that still vary among its members are partitioned into k + 1 new blocks. No matching pair is missed,
bucket sizes stay bounded, and each bucket emits at most one edge per member rather than all pairs.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    size,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from ledgerlift.llm.batches import as_list, map_text_column, map_slices
from ledgerlift.operators.clusters import connected_components
from ledgerlift.operators.frames import union_all
from ledgerlift.storage import stage

SEED = 42
BUCKET_SIZE = 1024
_SHINGLE_BATCH_SIZE = 1 << 15
_NUM_SALTS = 1024


def simhash(text: str, shingle: int) -> int:
    """Compute the SimHash fingerprint of a text as a signed 64-bit integer.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A bit is set if it is set in
    the XXH64 hashes of more than half the shingles. Text with fewer than ``shingle`` words forms a
    single shingle, and text with no words hashes to 0.
    """
    words = text.encode().lower().split()
    shingle_size = min(shingle, len(words))
    n_shingles = len(words) - shingle_size + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        shifted = (
            words[start + i : start + i + _SHINGLE_BATCH_SIZE]
            for i in range(shingle_size)
        )
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def _fingerprint(spark: SparkSession, shingle: int) -> Column:
    if shingle < 1:
        raise ValueError("shingle must be positive")
    fingerprint = map_text_column(
        spark, lambda texts: [simhash(t, shingle) for t in as_list(texts)], "long"
    )
    return fingerprint.alias("bits")


def _block_masks(varying_bits: str, n_blocks: int) -> str:
    """Return SQL that splits the set bits of ``varying_bits`` round-robin into block masks."""
    positions = f"filter(sequence(0, 63), place -> bit_get({varying_bits}, place) = 1)"
    return f"""transform(sequence(0, {n_blocks - 1}), block -> aggregate(
        filter({positions}, (place, nth) -> nth % {n_blocks} = block),
        0L, (bits, place) -> bits | shiftleft(1L, place)))"""


def _buckets(fingerprints: DataFrame, max_distance: int, bucket_size: int) -> DataFrame:
    """Bucket distinct fingerprints into ``members`` arrays of at most ``bucket_size`` elements.

    Every pair within ``max_distance`` shares at least one bucket.
    """
    bucket_keys = ["mask", "key"]

    def assign_buckets(df: DataFrame, masks: str) -> DataFrame:
        exploded = df.selectExpr("bits", f"explode({masks}) AS mask")
        return exploded.selectExpr("bits", "mask", "bits & mask AS key")

    pending = assign_buckets(
        fingerprints, f"array({_initial_block_masks(max_distance + 1)})"
    )
    completed = []
    while True:
        bucket_stats = pending.groupBy(*bucket_keys).agg(
            count("*").alias("size"), expr("bit_or(bits) ^ bit_and(bits)").alias("free")
        )
        split_masks = f"transform({_block_masks('free', max_distance + 1)}, block -> ~free | block) AS finer"
        oversized = stage(
            bucket_stats.filter(col("size") > bucket_size).selectExpr(
                *bucket_keys, split_masks
            )
        )
        if oversized.isEmpty():
            break
        # Every oversized bucket has more members than there are salts, so salting is cheap.
        n_salts = min(_NUM_SALTS, bucket_size)
        salted = pending.selectExpr(
            "*", f"int(pmod(xxhash64(bits), {n_salts})) AS salt"
        )
        replicated = oversized.selectExpr(
            "*", f"explode(sequence(0, {n_salts - 1})) AS salt"
        )
        joined = stage(
            salted.join(replicated.hint("merge"), [*bucket_keys, "salt"], "left")
        )
        completed.append(joined.filter("finer IS NULL").select(pending.columns))
        pending = stage(assign_buckets(joined, "finer").distinct())
    grouped = union_all([*completed, pending]).groupBy(*bucket_keys)
    members = grouped.agg(collect_set("bits").alias("members")).select("members")
    return members.filter(size("members") > 1)


def _initial_block_masks(n_blocks: int) -> str:
    masks = (
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    )
    return ", ".join(f"{mask - (mask >> 63 << 64)}L" for mask in masks)


def _find_spanning_edges(
    buckets: pa.ListArray, max_distance: int
) -> dict[str, np.ndarray]:
    """Compare all pairs per bucket and link each fingerprint to its component's minimum."""
    fingerprints = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    unique_fingerprints, node_ids = np.unique(fingerprints, return_inverse=True)
    root = np.arange(len(unique_fingerprints))
    unsigned = fingerprints.view(np.uint64)
    left = np.arange(len(fingerprints))
    gap = 1
    while len(left := left[left + gap < bucket_ends[left]]):
        matches = left[
            np.bitwise_count(unsigned[left] ^ unsigned[left + gap]) <= max_distance
        ]
        src = node_ids[matches]
        dst = node_ids[matches + gap]
        while np.any(root[src] != root[dst]):
            src_root, dst_root = root[src], root[dst]
            np.minimum.at(
                root, np.maximum(src_root, dst_root), np.minimum(src_root, dst_root)
            )
            while not np.array_equal(compressed := root[root], root):
                root = compressed
        gap += 1
    non_root = root != np.arange(len(root))
    return {
        "node": unique_fingerprints[non_root],
        "low": unique_fingerprints[root[non_root]],
    }


def with_component_roots(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Add ``root``, the component's minimum fingerprint, to rows with distinct ``bits``."""
    if max_distance < 0 or bucket_size < 2**max_distance:
        raise ValueError(
            "bucket_size must be at least 2 ** max_distance, which is not negative"
        )
    edges = map_slices(
        _buckets(fingerprints, max_distance, bucket_size),
        lambda batch: _find_spanning_edges(batch["members"], max_distance),
        "node long, low long",
        sized_by="members",
        size=1 << 16,
    )
    components = connected_components(edges, scope=()).withColumnRenamed("node", "bits")
    return fingerprints.join(components, "bits", "left").withColumn(
        "root", coalesce("low", "bits")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle: int = 3,
    max_distance: int = 3,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, the hex ``fingerprint`` and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is identified by its minimum ``doc_id``. ``bucket_size`` affects only performance.

    Null, empty and blank texts have fingerprint 0, which is matched like any other. Duplicate rows
    are preserved. A row with a null ID can connect other rows but never supplies the component ID.
    Empty input returns no rows.
    """
    doc_id = col("doc_id").cast("long")
    hashed = docs.select(doc_id, _fingerprint(docs.sparkSession, shingle))
    salted = stage(
        hashed.withColumn("salt", monotonically_increasing_id() % _NUM_SALTS)
    )
    fingerprints = salted.groupBy("bits").agg(
        F.min("doc_id").alias("first"), collect_set("salt").alias("salts")
    )
    with_roots = stage(
        with_component_roots(stage(fingerprints), max_distance, bucket_size)
    )
    component_ids = stage(
        with_roots.groupBy("root").agg(F.min("first").alias("component_id"))
    )
    component_lookup = with_roots.join(component_ids, "root").select(
        "bits", "component_id", explode("salts").alias("salt")
    )
    return salted.join(component_lookup.hint("merge"), ["bits", "salt"]).selectExpr(
        "doc_id", "lower(lpad(hex(bits), 16, '0')) AS fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle: int = 3,
    max_distance: int = 3,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Deduplicate ``docs``, keeping one unchanged row per ``find_near_duplicate_groups`` group.

    The row with the lowest ID is kept, with null IDs ordered last. Ties are broken by a content
    hash, and exact duplicate rows are kept once.
    """
    metadata_json = to_json(struct("*").dropFields("text"))
    sort_key = struct(
        col("doc_id").isNull().alias("nameless"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text", metadata_json).alias("content"),
    ).alias("key")
    hashed = docs.select(sort_key, _fingerprint(docs.sparkSession, shingle))
    fingerprints = stage(hashed.groupBy("bits").agg(F.min("key").alias("key")))
    groups = with_component_roots(fingerprints, max_distance, bucket_size).groupBy(
        "root"
    )
    canonical_keys = groups.agg(F.min("key").alias("key"))
    keyed_docs = docs.select(sort_key, struct("*").alias("doc")).dropDuplicates(["key"])
    return keyed_docs.join(canonical_keys.hint("merge"), "key", "left_semi").select(
        "doc.*"
    )
