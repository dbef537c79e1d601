"""The target books: Parquet tables with atomic multi-table commits.

A commit writes its new rows, plus tombstones for the keys it deletes or replaces, to a new
directory. It then publishes a small commit marker, and readers only see what the latest marker
lists. As a result, an interrupted commit has no effect, commit cost is proportional to the size of
the change, and previously read DataFrames keep their snapshot. Assumes a single writer at a time.

Rows are partitioned by company bucket, and the first commit fixes the bucket count. The marker
lists the buckets in each directory, so operations on a subset of companies only read and rewrite
those companies' buckets.
"""

import uuid
from collections import Counter
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.concurrency import run_concurrently
from ledgerlift.operators.frames import aggregate, empty, with_columns, union_all
from ledgerlift.operators.skew import lookup
from ledgerlift.sinks.buckets import (
    BUCKET_COLUMN,
    SMALL_BUCKET_COUNT,
    bucket_expr,
    get_bucket_count,
)
from ledgerlift.storage import (
    COMPRESSION,
    MarkerContent,
    VersionLog,
    exists,
    list_names,
)

# Routes each row to its target table when tables with the same schema share one DataFrame.
DESTINATION_COLUMN = "book_table"


@dataclass(frozen=True)
class BookTable:
    """A table definition: its ``columns`` with their types, and the ``key`` used for upserts."""

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()

    def schema(self, columns: Iterable[str]) -> str:
        """Return the DDL schema string for the given columns."""
        return ", ".join(f"{name} {self.columns[name]}" for name in columns)

    def conform(
        self,
        df: DataFrame,
        columns: Iterable[str] | None = None,
        keep: Iterable[str] = (),
    ) -> DataFrame:
        """Select ``columns`` (default: all) cast to the table's types, plus ``keep`` unchanged."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {self.columns[name]}) AS {name}"
                for name in columns or self.columns
            ),
            *keep,
        )


@dataclass(frozen=True)
class Change:
    """An append, upsert or overwrite of one table.

    ``rows`` are appended, and existing rows whose key is in ``replacing`` are deleted. With
    ``rewrite``, they overwrite the whole table, or only ``buckets`` if given.

    If ``rows`` has a ``DESTINATION_COLUMN``, the table receives only the rows routed to it, and all
    changes sharing that DataFrame are written in one pass. Set ``in_place`` for rows that are
    already evenly distributed to skip the shuffle by bucket when the bucket count is small.
    """

    table: BookTable
    rows: DataFrame
    replacing: DataFrame | None = None
    rewrite: bool = False
    buckets: Collection[int] | None = None
    in_place: bool = False

    def surviving(self, buckets_by_path: dict[str, list[int]]) -> dict[str, list[int]]:
        """Return the directories and buckets that this change does not overwrite."""
        if not self.rewrite:
            return dict(buckets_by_path)
        if self.buckets is None:
            return {}
        retained = {
            path: sorted(set(ids) - set(self.buckets))
            for path, ids in buckets_by_path.items()
        }
        return {path: ids for path, ids in retained.items() if ids}


@dataclass(frozen=True)
class _WritePass:
    """One write within a commit: new ``rows`` or tombstones (``withdrawn``) for ``tables``."""

    tables: list[str]
    kind: str
    rows: DataFrame
    in_place: bool = False


class Books:
    """Transactional store for the books in one directory, which need not exist yet."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._versions = VersionLog(spark, folder)

    def _state(self) -> MarkerContent:
        version, marker = self._versions.latest()
        defaults = {"labels": {}, "tables": {}, "buckets": get_bucket_count(self.spark)}
        return {"number": version, **defaults, **marker}

    def buckets_of(self, df: DataFrame) -> set[int]:
        """Return the bucket IDs of the companies in ``df``."""
        bucket_sql = bucket_expr("company_id", self._state()["buckets"])
        return {row[0] for row in df.selectExpr(bucket_sql).distinct().collect()}

    def steps(self, label: str) -> int:
        """Return the number of steps committed under ``label``."""
        return self._state()["labels"].get(label, 0)

    def has(self, label: str) -> bool:
        """Return whether anything has been committed under ``label``."""
        return self.steps(label) > 0

    def tables(self) -> list[BookTable]:
        """List the tables that have at least one commit."""
        return [
            BookTable(name, metadata["columns"], tuple(metadata["key"]))
            for name, metadata in self._state()["tables"].items()
        ]

    def read(
        self,
        table: BookTable,
        keys: DataFrame | None = None,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the latest snapshot of a table.

        Args:
            table: the table to read; empty until its first commit.
            keys: read only the rows matching these keys.
            buckets: read only these company buckets.
        """
        metadata = self._state()["tables"].get(table.name)
        if metadata is None:
            return empty(self.spark, table.schema(table.columns))

        def get_paths(kind: str) -> list[str]:
            return [
                f"{self.folder}/{path}/{BUCKET_COLUMN}={bucket}"
                for path, bucket_ids in metadata[kind].items()
                for bucket in bucket_ids
                if buckets is None or bucket in buckets
            ]

        def scan(columns: Iterable[str], paths: list[str]) -> DataFrame:
            schema = f"{table.schema(columns)}, _commit int"
            reader = self.spark.read.schema(schema)
            return reader.parquet(*paths) if paths else empty(self.spark, schema)

        df = scan(table.columns, get_paths("rows"))
        if keys is None and not get_paths("withdrawn"):
            return df.drop("_commit")
        tombstones_df = scan(table.key, get_paths("withdrawn"))
        if keys is None:
            last_delete_df = aggregate(
                tombstones_df, table.key, _withdrawn_by="max(_commit)"
            )
            df = lookup(df, last_delete_df, table.key)
        else:
            all_keys_df = union_all(
                [tombstones_df, keys.selectExpr(*table.key, "true AS _wanted")]
            )
            last_delete_df = aggregate(
                all_keys_df,
                table.key,
                _withdrawn_by="max(_commit)",
                _wanted="bool_or(_wanted)",
            )
            df = lookup(df, last_delete_df.filter("_wanted"), table.key, how="inner")
        return df.filter("(_commit < _withdrawn_by) IS NOT TRUE").selectExpr(
            *table.columns
        )

    def commit(
        self, changes: Iterable[Change], label: str | None = None, step: int = 0
    ) -> None:
        """Apply all changes atomically, unless this ``step`` of ``label`` is already committed."""
        labels = self._state()["labels"]
        if label is None:
            self._publish(changes, labels)
        elif step >= self.steps(label):
            self._publish(changes, {**labels, label: step + 1})

    def _publish(self, changes: Iterable[Change], labels: dict[str, int]) -> None:
        state = self._state()
        version = state["number"] + 1
        attempt_id = f"{version:08d}-{uuid.uuid4().hex}"
        tables = dict(state["tables"])
        writes: list[_WritePass] = []
        shared_writes: dict[int, _WritePass] = {}
        for change in list(changes):
            table = change.table
            previous = tables.get(table.name, {})
            retained = {
                kind: change.surviving(previous.get(kind, {}))
                for kind in ("rows", "withdrawn")
            }
            tables[table.name] = {
                "columns": table.columns,
                "key": table.key,
                **retained,
            }
            if DESTINATION_COLUMN in change.rows.columns:
                df = table.conform(change.rows, keep=[DESTINATION_COLUMN])
                write_pass = _WritePass([], "rows", df, change.in_place)
                shared_writes.setdefault(id(change.rows), write_pass).tables.append(
                    table.name
                )
            else:
                df = table.conform(change.rows)
                writes.append(_WritePass([table.name], "rows", df, change.in_place))
            if change.replacing is not None and retained["rows"]:
                tombstones_df = table.conform(change.replacing, table.key).distinct()
                writes.append(_WritePass([table.name], "withdrawn", tombstones_df))

        def write(write_pass: _WritePass) -> None:
            base_path = f"{'-'.join(write_pass.tables)}/{attempt_id}/{write_pass.kind}"
            bucket_sql = bucket_expr("company_id", state["buckets"])
            df = with_columns(
                write_pass.rows, _commit=str(version), **{BUCKET_COLUMN: bucket_sql}
            )
            partition_cols = [
                name
                for name in (DESTINATION_COLUMN, BUCKET_COLUMN)
                if name in df.columns
            ]
            if not write_pass.in_place or state["buckets"] > SMALL_BUCKET_COUNT:
                df = df.hint("rebalance", *partition_cols)
            df.sortWithinPartitions(*partition_cols, "company_id").write.parquet(
                f"{self.folder}/{base_path}",
                partitionBy=partition_cols,
                compression=COMPRESSION,
            )
            for name in write_pass.tables:
                path = (
                    f"{base_path}/{DESTINATION_COLUMN}={name}"
                    if DESTINATION_COLUMN in partition_cols
                    else base_path
                )
                if bucket_ids := self._buckets_in(path):
                    tables[name][write_pass.kind][path] = bucket_ids

        run_concurrently(self.spark, write, [*shared_writes.values(), *writes])
        marker = {"labels": labels, "tables": tables, "buckets": state["buckets"]}
        self._versions.publish(version, marker)

    def _buckets_in(self, relative_path: str) -> list[int]:
        folder = f"{self.folder}/{relative_path}"
        names = list_names(self.spark, folder) if exists(self.spark, folder) else []
        partition_specs = (name.split("=") for name in names)
        return sorted(
            int(spec[1]) for spec in partition_specs if spec[0] == BUCKET_COLUMN
        )

    def compact(self, min_dirs: int) -> None:
        """Compact only the buckets that are fragmented across ``min_dirs`` or more directories."""
        changes = []
        for table, metadata in zip(self.tables(), self._state()["tables"].values()):
            dir_counts = Counter(
                chain(*metadata["rows"].values(), *metadata["withdrawn"].values())
            )
            if fragmented := {
                bucket for bucket, count in dir_counts.items() if count >= min_dirs
            }:
                df = self.read(table, buckets=fragmented)
                changes.append(Change(table, df, rewrite=True, buckets=fragmented))
        if changes:
            self.commit(changes)

    def copy_from(self, source: "Books") -> None:
        """Overwrite these books with a full, independent copy of ``source`` in one commit.

        Use this to create or restore a backup, or pass the same books as ``source`` to compact
        them. Commit labels are replaced too, so imports not recorded in ``source`` can be rerun.

        Raises:
            FileNotFoundError: if ``source`` has no commit, e.g. a wrong path or incomplete backup.
        """
        if not source.tables():
            raise FileNotFoundError(f"no books at {source.folder}")
        tables = {table.name: table for table in (*self.tables(), *source.tables())}
        changes = [
            Change(table, source.read(table), rewrite=True) for table in tables.values()
        ]
        self._publish(changes, source._state()["labels"])


LEDGERS = BookTable(
    "ledgers",
    {
        "company_id": "bigint",
        "ledger": "string",
        "source_kind": "string",
        "row_id": "bigint",
        "parent_group": "string",
        "gstin": "string",
        "email": "string",
        "opening_balance": "decimal(28,2)",
        "merged_rows": "bigint",
    },
    key=("company_id", "ledger"),
)

BOOKED_KEY = ("company_id", "guid", "voucher_type")

_VOUCHER_IDENTITY = {
    "company_id": "bigint",
    "guid": "string",
    "exported_at": "timestamp_ntz",
    "voucher_type": "string",
    "header_row": "bigint",
    "voucher_date": "date",
}

VOUCHERS = BookTable(
    "vouchers",
    {
        **_VOUCHER_IDENTITY,
        "document_id": "string",
        "voucher_number": "string",
        "party_name": "string",
        "narration": "string",
        "amount": "decimal(28,2)",
        "legs": "bigint",
    },
    key=BOOKED_KEY,
)

LEGS = BookTable(
    "legs",
    {
        **_VOUCHER_IDENTITY,
        "leg_no": "int",
        "role": "string",
        "ledger": "string",
        "is_debit": "boolean",
        "amount": "decimal(18,2)",
        "book_amount": "decimal(18,2)",
    },
    key=BOOKED_KEY,
)

BILL_COLUMNS = {
    "bill_type": "string",
    "bill_name": "string",
    "bill_amount": "decimal(18,2)",
}

ALLOCATIONS = BookTable(
    "bill_allocations",
    {**_VOUCHER_IDENTITY, "party_name": "string", **BILL_COLUMNS},
    key=BOOKED_KEY,
)
