"""Skew-resistant running totals and lookup joins.

A plain window sends every row of a key to one task. Here the rows of a key are first split into
ordered *blocks*. Windows then run within each block, and only one aggregate row per block is
combined with the other blocks of the key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from ledgerlift.functions.sql import exprs, named
from ledgerlift.operators.frames import aggregate, with_columns, union_all
from ledgerlift.storage import stage

BLOCK_COLUMN = "_block"
BLOCK_SPAN = 16384
ROWS_PER_KEY = 500_000

# Maximum size of the sparse lookup's Bloom filter in 64-bit words, regardless of the key count.
FILTER_WORDS = 1 << 19


def position_block(position: str) -> str:
    """Return SQL for the block id of an integer position. Unique positions bound the block size."""
    return f"({position}) div {BLOCK_SPAN}"


def over(keys: Sequence[str], order: Sequence[str], until: str = "CURRENT ROW") -> str:
    """Build an OVER clause whose frame runs from the start of the partition to ``until``."""
    return (
        f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)} "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND {until})"
    )


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: str | None = None,
    **totals: str,
) -> DataFrame:
    """Add a per-key cumulative sum, including the current row, for each of ``totals``.

    Args:
        rows: the input DataFrame; null is treated as a regular key value.
        keys: the columns to partition the sums by.
        order: ascending sort expressions that order the rows of a key without ties.
        block: an expression that is non-decreasing along ``order``, with a bounded number of rows
            per key and value. If omitted, the rows are range-partitioned and staged, and each
            partition is a block, which balances any distribution at the cost of an extra pass.
        totals: output column names mapped to the expressions to sum.
    """
    if block is None:
        partitioned = rows.repartitionByRange(*exprs(*keys, *order))
        with_block = stage(
            with_columns(partitioned, **{BLOCK_COLUMN: "spark_partition_id()"})
        )
    else:
        with_block = with_columns(rows, **{BLOCK_COLUMN: block})
    terms = with_columns(with_block, _is_row="true", **totals)

    # Prepend an offset row to each later block, holding the total of all preceding blocks.
    block_totals = aggregate(
        terms, [*keys, BLOCK_COLUMN], **{name: f"sum({name})" for name in totals}
    )
    preceding_window = over(keys, [BLOCK_COLUMN], until="1 PRECEDING")
    block_offsets = block_totals.selectExpr(
        *keys,
        BLOCK_COLUMN,
        "false AS _is_row",
        f"count(*) {preceding_window} AS _earlier_blocks",
        *named({name: f"sum({name}) {preceding_window}" for name in totals}),
    ).filter("_earlier_blocks > 0")

    running_window = over([*keys, BLOCK_COLUMN], ["_is_row", *order])
    sum_exprs = named({name: f"sum({name}) {running_window}" for name in totals})
    with_totals = union_all([terms, block_offsets]).selectExpr(
        *rows.columns, *sum_exprs, "_is_row"
    )
    return with_totals.filter("_is_row").drop("_is_row")


def running_totals_of_many_keys(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    rows_per_key: int = ROWS_PER_KEY,
    **totals: str,
) -> DataFrame:
    """Compute ``running_totals`` for an input that is expensive to recompute and has few hot keys.

    The input is materialized once. Keys with up to ``rows_per_key`` rows then use one shuffle and a
    plain window, and only the rows of larger keys are range-partitioned.
    """
    staged = stage(rows)
    hot_keys = stage(
        aggregate(staged, keys, _rows="count(*)").filter(f"_rows > {rows_per_key}")
    )
    sum_exprs = named(
        {name: f"sum({term}) {over(keys, order)}" for name, term in totals.items()}
    )
    small_key_totals = lookup(staged, hot_keys, keys, "left_anti").selectExpr(
        *rows.columns, *sum_exprs
    )
    if hot_keys.isEmpty():
        return small_key_totals
    hot_key_totals = running_totals(
        lookup(staged, hot_keys, keys, "left_semi"), keys, order, **totals
    )
    return union_all([small_key_totals, hot_key_totals])


def lookup(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, to a ``dimension`` with one row per key.

    The join is null-safe. That comparison also gives a freshly aggregated dimension its own
    shuffle, without which adaptive execution would not split the skewed partitions of ``facts``.
    No broadcast is forced. Spark may still choose one based on its size estimate, so add a
    ``merge`` hint to a dimension that is much larger than its source files.
    """
    key_aliases = {key: f"_their_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    joined = facts.join(
        dimension.withColumnsRenamed(key_aliases), expr(join_condition), how
    )
    return joined.drop(*key_aliases.values())


def sparse_lookup(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a prefiltered ``lookup`` for ``facts`` that rarely match and are cheap to scan twice.

    The dimension is staged, and a bounded-size Bloom filter of its keys is broadcast. Only facts
    that pass the filter are shuffled for the exact join, so false positives never affect the result.
    """
    dtypes = dict(facts.dtypes)
    key_hash = (
        f"xxhash64({', '.join(f'try_cast({key} AS {dtypes[key]})' for key in keys)})"
    )
    word_index = f"pmod({key_hash} >> 12, {FILTER_WORDS})"
    bitmask = f"(shiftleft(1L, int({key_hash} & 63)) | shiftleft(1L, int(({key_hash} >> 6) & 63)))"
    staged = stage(dimension)
    bloom_filter = broadcast(
        aggregate(staged, [f"{word_index} AS _word"], _bits=f"bit_or({bitmask})")
    )
    might_contain = expr(f"{word_index} = _word AND ({bitmask} & ~_bits) = 0")
    joined = lookup(
        facts.join(bloom_filter, might_contain, "left_semi"), staged, keys, how
    )
    if how in ("inner", "left_semi"):
        return joined
    return union_all([joined, facts.join(bloom_filter, might_contain, "left_anti")])
