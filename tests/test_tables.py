"""Tests for persisted tables: the clean layer, posting tables, quarantine and staging tables."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from ledgerlift import storage
from ledgerlift.entities import BILLS, CLEAN_LAYER_ENTITIES, INVOICES, JOURNALS
from ledgerlift.plans import clean_layer, landed_tables
from ledgerlift.plans.posting_tables import read_posting_table, write_posting_tables
from ledgerlift.session import settings
from ledgerlift.sinks.buckets import BUCKET_COLUMN, BUCKETS_SETTING
from ledgerlift.sinks.tables import read_table, write_table
from ledgerlift.sources.tables import read_clean, read_raw
from tests.compare import assert_rows, to_multiset, count_shuffles, stated
from tests.exports import parse_rows, write_export, write_rows


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_clean_layer_round_trip(spark, unruly_dir, tmp_path, file_format):
    raw = read_raw(spark, unruly_dir)
    clean = read_clean(spark, unruly_dir)
    counts = clean_layer.build_clean_layer(
        spark, raw, str(tmp_path), file_format=file_format
    )
    read_written = clean_layer.read_clean_layer(spark, str(tmp_path))
    for entity in CLEAN_LAYER_ENTITIES:
        expected = to_multiset(clean(entity))
        assert read_written(entity).dtypes == clean(entity).dtypes
        assert to_multiset(read_written(entity)) == expected
        assert counts[entity.name] == clean_layer.RowCounts(
            expected.total(), expected.total()
        )
    read_company = clean_layer.read_clean_layer(spark, str(tmp_path), company_id=2)
    assert to_multiset(read_company(INVOICES)) == to_multiset(
        clean(INVOICES).filter("company_id = 2")
    )


def test_rebuild_with_missing_entity_succeeds_and_clears_stale_rows(
    spark, unruly_dir, tmp_path
):
    output_dir = str(tmp_path / "output")
    write_rows(
        tmp_path / "export" / "journal_lines.parquet", "journal_lines", [{"debit": "1"}]
    )
    for export_dir in (unruly_dir, str(tmp_path / "export")):
        clean_layer.build_clean_layer(spark, read_raw(spark, export_dir), output_dir)
    read_written = clean_layer.read_clean_layer(spark, output_dir)
    assert (read_written(JOURNALS).count(), read_written(BILLS).count()) == (1, 0)


def test_table_missing_required_column_is_rejected_and_reported(spark, tmp_path):
    journals = parse_rows("""
        journal_number | journal_date | account | debit | credit
        J              | 31-31-2024   | Rent    | 5     |
                       |              | Till    | 1,0   | 5""")
    export_dir = write_export(tmp_path, journal_lines=journals, bill_lines=[{}])
    for table, column in ((JOURNALS, "credit"), (BILLS, "vendor_notes")):
        path = tmp_path / f"{table.name}.parquet"
        pq.write_table(pq.read_table(path).drop_columns(column), path)

    assert_rows(
        landed_tables.check_tables(spark, export_dir).filter(
            "source_table = 'journal_lines'"
        ),
        """
        column_name    | row_count | blank_cells | unreadable_cells | status
        journal_number | 2         | 1           | 0                | gaps
        journal_date   | 2         | 1           | 1                | unusable
        account        | 2         | 0           | 0                | ok
        debit          | 2         | 0           | 1                | gaps
        credit         | 2         | 2           | 0                | absent""",
    )
    output_dir = str(tmp_path / "output")
    for raw in (
        read_raw(spark, export_dir),
        landed_tables.read_validated_tables(spark, export_dir, output_dir),
    ):
        assert (raw(JOURNALS).count(), raw(BILLS).count()) == (0, 1)
    assert landed_tables.refused_tables(spark, output_dir) == {
        "journal_lines": ["credit"]
    }


def test_bucket_count_is_configurable(spark, tmp_path):
    with settings(spark, {BUCKETS_SETTING: "7"}):
        write_table(spark.range(100).toDF("company_id"), str(tmp_path))
    assert len(list(tmp_path.glob(f"*/{BUCKET_COLUMN}=*"))) == 7
    assert read_table(spark, str(tmp_path), company_id=42).count() == 1


def test_iteration_tables_retain_only_latest_staged_table(spark):
    iteration_tables = storage.IterationTables(spark)
    first_df = iteration_tables.stage(spark.range(3))
    files = [Path(urlparse(file).path) for file in first_df.inputFiles()]
    assert iteration_tables.stage(first_df.union(first_df)).count() == 6
    assert files and not any(file.exists() for file in files)


def test_invalid_input_directory_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_raw(spark, str(tmp_path / "mistyped"))
    with pytest.raises(FileNotFoundError):
        clean_layer.read_clean_layer(spark, str(tmp_path))


def test_posting_tables_can_be_read_by_company_and_month(spark, unruly_dir, tmp_path):
    row_counts = write_posting_tables(
        spark, read_clean(spark, unruly_dir), str(tmp_path)
    )
    assert row_counts["vouchers"] == stated("voucher_headers", unruly_dir).num_rows
    full_df = read_posting_table(spark, str(tmp_path), "bill_allocations")
    filtered_df = read_posting_table(
        spark, str(tmp_path), "bill_allocations", 1, "2024-12"
    )
    assert to_multiset(full_df) == to_multiset(stated("bill_allocations", unruly_dir))
    assert (
        to_multiset(filtered_df)
        == to_multiset(full_df.filter("company_id = 1 AND voucher_date = '2024-12-31'"))
        != {}
    )


def test_quarantine_preserves_raw_values(spark, tmp_path):
    export_dir = write_export(
        tmp_path, journal_lines=[{"debit": " -5 ", "notes": " as is "}]
    )
    rejects = clean_layer.write_quarantine(
        spark, read_raw(spark, export_dir), str(tmp_path)
    ).collect()
    skipped_by_reason = {row.reason: row.skipped for row in rejects}
    assert skipped_by_reason == {"blank_key": True, "negative_side": False}
    assert {(row.cells["debit"], row.cells["notes"]) for row in rejects} == {
        (" -5 ", " as is ")
    }


def test_staging_tables_are_written_to_checkpoint_directory(spark):
    checkpoint_dir = spark.conf.get(storage.CHECKPOINT_SETTING)
    staged_df = storage.stage(spark.range(3))
    assert all(
        Path(urlparse(file).path).is_relative_to(checkpoint_dir)
        for file in staged_df.inputFiles()
    )
    with storage.own_folder(
        spark, storage.new_working_path(spark, "test"), keep=False
    ) as temp_dir:
        assert storage.stage(spark.range(3), temp_dir).count() == 3
    assert not Path(temp_dir).exists()
    assert staged_df.count() == 3


def test_existing_directory_contents_are_preserved(spark, tmp_path):
    (tmp_path / "kept.txt").write_text("kept")
    with pytest.raises(FileExistsError), storage.own_folder(
        spark, str(tmp_path), keep=False
    ):
        pass
    write_table(spark.range(1).toDF("company_id"), str(tmp_path))
    assert (tmp_path / "kept.txt").read_text() == "kept"


def test_failed_overwrite_preserves_previous_table_version(spark, tmp_path):
    original_df = spark.range(2).toDF("company_id")
    failing_df = original_df.selectExpr(
        "*", "int(raise_error('made-up failure')) AS value"
    )
    write_table(original_df, str(tmp_path))
    with pytest.raises(Exception, match="made-up failure"):
        write_table(failing_df, str(tmp_path))
    assert to_multiset(read_table(spark, str(tmp_path))) == to_multiset(original_df)


def test_marker_cannot_be_overwritten(spark, tmp_path):
    path = str(tmp_path / "marker.json")
    storage.write_marker(spark, path, {"writer": "first"})
    with pytest.raises(FileExistsError):
        storage.write_marker(spark, path, {"writer": "second"})
    assert storage.read_marker(spark, path) == {"writer": "first"}


def test_clean_layer_write_adds_no_shuffles(spark, unruly_dir, tmp_path):
    raw = read_raw(spark, unruly_dir)
    baseline_shuffles = count_shuffles(
        spark, lambda: [raw(entity).count() for entity in CLEAN_LAYER_ENTITIES]
    )
    build_shuffles = count_shuffles(
        spark, lambda: clean_layer.build_clean_layer(spark, raw, str(tmp_path))
    )
    assert build_shuffles == baseline_shuffles
