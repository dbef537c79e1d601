"""DataFrame helpers shared by the operators."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from ledgerlift.functions.sql import exprs, literal, named, stack_rows

Part = TypeVar("Part")


def empty(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame whose plan lets the optimizer eliminate joins against it."""
    fields = StructType.fromDDL(schema).fields
    nulls = {
        field.name: f"CAST(NULL AS {field.dataType.simpleString()})" for field in fields
    }
    return spark.range(1).selectExpr(*named(nulls)).filter("false")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def build_and_union(
    build: Callable[[Part], DataFrame], parts: Iterable[Part]
) -> DataFrame:
    """Build one DataFrame per part and union them. Uses threads because plan analysis is slow."""
    with ThreadPoolExecutor() as pool:
        return union_all(pool.map(build, parts))


def with_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Append columns defined by SQL expressions."""
    return df.selectExpr("*", *named(columns))


def aggregate(df: DataFrame, keys: Sequence[str], /, **aggregations: str) -> DataFrame:
    """Group by ``keys`` and compute the given aggregate expressions."""
    return df.groupBy(*exprs(*keys)).agg(*exprs(*named(aggregations)))


def aggregate_grouping_sets(
    df: DataFrame, grouping_sets: Sequence[Sequence[str]], /, **aggregations: str
) -> DataFrame:
    """Aggregate over multiple grouping sets. Keys outside a row's grouping set are null."""
    keys = dict.fromkeys(key for key_set in grouping_sets for key in key_set)
    grouped = df.groupingSets(
        [exprs(*key_set) for key_set in grouping_sets], *exprs(*keys)
    )
    return grouped.agg(*exprs(*named(aggregations)))


def findings(
    df: DataFrame, label_column: str, conditions: Mapping[str, str]
) -> DataFrame:
    """Return one row per input row and matching condition, named in ``label_column``."""
    unpivot_expr = stack_rows(
        f"{label_column}, _met",
        [(literal(name), cond) for name, cond in conditions.items()],
    )
    return df.selectExpr("*", unpivot_expr).filter("_met").drop("_met")


def count_by(df: DataFrame, column: str) -> dict[str, int]:
    """Collect the row count for each value of ``column``, which must have low cardinality."""
    return dict(df.groupBy(column).agg(count("*")).collect())
