"""Tests for raw backup ingestion and end-to-end migration."""

import zipfile
from collections import Counter

import pyarrow.parquet as pq
import pytest

from ledgerlift.entities import ACCOUNTS, ENTITIES
from ledgerlift.operators import backup_files, skew
from ledgerlift.plans import backup_intake
from ledgerlift.queries import backups as queries
from ledgerlift.sinks.tables import read_table
from ledgerlift.sources import backups
from tests import by_hand
from tests.compare import to_multiset
from tests.exports import write_export


def collect_records(source):
    fields_df = backup_files.read_fields(
        backup_files.select_expected_files(source.listing), source.chunks
    )
    return to_multiset(backup_files.align_records(fields_df).drop("fields"))


def load_assigned_backups(spark, backup_dir, output_dir, **size_options):
    source = backups.from_folder(spark, str(backup_dir), **size_options)
    return backup_intake.assigned(
        source, backup_intake.assign_backups(source, str(output_dir))
    )


def read_export_files(data_dir):
    return pq.read_table(f"{data_dir}/export_files.parquet").to_pylist()


def unpack_files(target_dir, files):
    for file in files:
        path = target_dir / str(file["company_id"]) / file["member_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes((file["file_text"] or "").encode())
    return str(target_dir)


@pytest.fixture(scope="module")
def distinct_files_dir(unruly_dir, tmp_path_factory):
    """Write the edge-case backups deduplicated and sorted by path, as a folder would hold them."""
    files = {
        (file["company_id"], file["member_path"].replace("\\", "/")): file["file_text"]
        for file in read_export_files(unruly_dir)
    }
    rows = [
        {
            "company_id": company_id,
            "member_path": path,
            "file_text": files[company_id, path],
        }
        for company_id, path in sorted(files)
    ]
    return write_export(tmp_path_factory.mktemp("distinct"), export_files=rows)


@pytest.fixture(scope="module")
def landed_by_hand(unruly_dir, tmp_path_factory):
    return by_hand.land_backups(unruly_dir, tmp_path_factory.mktemp("landed"))


def test_ingested_records_match_reference(spark, unruly_dir):
    assert to_multiset(
        queries.ingest_backup_csv(spark, unruly_dir)
    ) == by_hand.expected_ingested_records(unruly_dir)


@pytest.mark.parametrize("export", ["sample_dir", "unruly_dir"])
def test_file_checks_match_reference(spark, request, export):
    data_dir = request.getfixturevalue(export)
    entities = {entity.file_name: entity for entity in ENTITIES}
    assert to_multiset(queries.check_backup_files(spark, data_dir)) == Counter(
        (company_id, name, *by_hand.expected_file_check(records, entities[name]))
        for (company_id, name), records in by_hand.read_expected_files(data_dir).items()
        if name in entities
    )


@pytest.mark.parametrize("root", ["x/", "_export/", ".bak/"])
def test_folder_source_matches_table_source(spark, distinct_files_dir, tmp_path, root):
    files = read_export_files(distinct_files_dir)
    files = [
        {**file, "member_path": file["member_path"].replace("x/", root)}
        for file in files
    ]
    backup_dir = unpack_files(tmp_path / "all (1) + 100%20", files)
    source = load_assigned_backups(
        spark, backup_dir, tmp_path / "output", chunk_characters=300, split_bytes=1000
    )
    assert to_multiset(source.listing.select("company_id", "member_path")) == Counter(
        (file["company_id"], file["member_path"]) for file in files
    )
    assert collect_records(source) == by_hand.expected_ingested_records(
        distinct_files_dir
    )


def test_zip_source_matches_table_source(
    spark, distinct_files_dir, tmp_path, tmp_path_factory
):
    for file in read_export_files(distinct_files_dir):
        with zipfile.ZipFile(tmp_path / f"{file['company_id']}.zip", "a") as archive:
            archive.writestr(file["member_path"], file["file_text"] or "")
    # Two deliberately corrupt archives: one is not a ZIP file, the other has a checksum mismatch.
    (tmp_path / "98.zip").write_bytes(b"no archive")
    with zipfile.ZipFile(tmp_path / "99.zip", "w") as archive:
        archive.writestr("Item.csv", "Item Name\n" + "Lamp\n" * 9000 + "Desk\n")
    (tmp_path / "99.zip").write_bytes(
        (tmp_path / "99.zip").read_bytes().replace(b"Desk", b"Disk")
    )

    output_dir = str(tmp_path_factory.mktemp("intake"))
    source = load_assigned_backups(spark, tmp_path, output_dir, chunk_characters=200)
    assert collect_records(source) == by_hand.expected_ingested_records(
        distinct_files_dir
    )
    corrupt_df = backup_intake.read_assignments(spark, output_dir).filter(
        "company_id > 90"
    )
    assert dict(corrupt_df.select("company_id", "status").collect()) == {
        98: "damaged",
        99: "assigned",
    }


def test_well_formed_records_are_counted_without_header_join(spark, monkeypatch):
    # Synthetic file in which one record has an extra field.
    text = "Account Name,Account Type\n" + "Rent,Expense\n" * 50 + "Till\n" + "a,b,c\n"
    schema = "company_id long, file_id long, member_path string, file_text string"
    files_df = spark.createDataFrame([(1, 1, f"x/{ACCOUNTS.file_name}", text)], schema)
    source = backups.from_table(files_df)
    selected_df = backup_files.select_expected_files(source.listing)
    fields_df = backup_files.read_fields(selected_df, source.chunks)
    join_row_counts, original_lookup = [], skew.lookup

    def lookup_spy(facts_df, *args):
        join_row_counts.append(facts_df.count())
        return original_lookup(facts_df, *args)

    for module in (skew, backup_files):
        monkeypatch.setattr(module, "lookup", lookup_spy)
    checks_df = backup_files.check_files(selected_df, fields_df).filter(
        "status <> 'missing'"
    )
    assert to_multiset(checks_df.select("usable_records", "too_long_records")) == {
        (51, 1): 1
    }
    assert max(join_row_counts) == 3
    malformed_df = backup_files.malformed_records(fields_df).select(
        "record_no", "fields"
    )
    assert to_multiset(malformed_df) == {(52, ("a", "b", "c")): 1}
    assert max(join_row_counts) == 3
