"""Migrate, validate and report on multi-company bookkeeping exports."""

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.entities import INVOICES, RECEIPTS
from ledgerlift.envelopes import TAG_PREFIX
from ledgerlift.operators import backup_files, imports, quality
from ledgerlift.operators.cleaning import clean_tables
from ledgerlift.operators.masters import MasterMode
from ledgerlift.plans import (
    backup_intake,
    backup_migration,
    book_imports,
    clean_layer,
    file_audit,
    file_imports,
)
from ledgerlift.plans.delta_import import generate_delta
from ledgerlift.plans.import_folder import ImportFolder, RunOptions
from ledgerlift.plans.itemized_import import (
    ITEMIZED_PROFILE,
    generate_itemized,
    itemized_figures,
)
from ledgerlift.plans.landed_tables import read_validated_tables
from ledgerlift.plans.posting_tables import write_posting_tables
from ledgerlift.plans.repair import repair_and_reimport
from ledgerlift.plans.report_pack import write_reports
from ledgerlift.plans.signoff import sign_off
from ledgerlift.plans.summary_import import (
    SUMMARY_PROFILE,
    generate_summary,
    summary_figures,
)
from ledgerlift.queries import get_catalog
from ledgerlift.rules import DEFAULT_RULES, Rules
from ledgerlift.session import build_session
from ledgerlift.sinks.books import Books
from ledgerlift.sinks.import_files import ENTRIES_PER_FILE
from ledgerlift.sources import backups, tables
from ledgerlift.streaming import invoices, receipts
from ledgerlift.streaming.backups import keep_backup_status
from ledgerlift.streaming.runner import read_file_stream

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

PROFILES = {profile.name: profile for profile in (ITEMIZED_PROFILE, SUMMARY_PROFILE)}

BACKUP_READERS = {
    "folder": backups.from_folder,
    "table": lambda spark, path: backups.from_table(spark.read.parquet(path)),
}

# Maps each streaming job to its start function and the schemas of its input directories.
STREAMS = {
    "new-invoices": (invoices.import_new_invoices, [tables.FEED_SCHEMA]),
    "ledger-balances": (invoices.keep_ledger_balances, [tables.FEED_SCHEMA]),
    "receipt-day-book": (receipts.keep_day_book, [RECEIPTS.landed_schema]),
    "bill-settlement": (
        receipts.keep_settlement,
        [INVOICES.landed_schema, RECEIPTS.landed_schema],
    ),
}


def _load_backups(spark: SparkSession, given: Arguments) -> backups.Backups:
    return BACKUP_READERS[given.layout](spark, given.backups)


def _read_optional_table(spark: SparkSession, path: str | None) -> DataFrame | None:
    return spark.read.parquet(path) if path else None


def _load_assignments(spark: SparkSession, given: Arguments) -> DataFrame | None:
    return (
        backup_intake.read_assignments(spark, given.output)
        if given.as_identified
        else None
    )


def _build_run_options(spark: SparkSession, given: Arguments) -> RunOptions:
    return RunOptions(
        rules=given.rules,
        resume=given.resume,
        through=given.through,
        entries_per_file=given.entries_per_file,
        company_names=_read_optional_table(spark, given.company_names),
    )


def identify(spark: SparkSession, given: Arguments) -> DataFrame:
    """Match backups to companies by name and report unmatched backups."""
    companies_df = _read_optional_table(spark, given.company_names)
    manual_df = _read_optional_table(spark, given.by_hand)
    return backup_intake.assign_backups(
        _load_backups(spark, given), given.output, companies_df, manual_df
    )


def verify(spark: SparkSession, given: Arguments) -> DataFrame:
    """Report which expected files are present in each backup."""
    loaded_backups = _load_backups(spark, given)
    expected_files_df = backup_files.select_expected_files(loaded_backups.listing)
    if loaded_backups.entries is None:
        return expected_files_df
    return loaded_backups.entries.join(expected_files_df, "company_id", "left").drop(
        "company_id"
    )


def migrate(spark: SparkSession, given: Arguments) -> DataFrame:
    """Run every stage, from raw backups to import files."""
    is_itemized = given.profile == ITEMIZED_PROFILE.name
    run_migration = (
        backup_migration.migrate_itemized
        if is_itemized
        else backup_migration.migrate_summary
    )
    options = _build_run_options(spark, given)
    assignments_df = _load_assignments(spark, given)
    return run_migration(
        _load_backups(spark, given), given.output, options, assignments_df
    )


def ingest(spark: SparkSession, given: Arguments) -> DataFrame:
    """Ingest raw backups into string-typed landing tables and report on each file."""
    assignments_df = _load_assignments(spark, given)
    companies_df = _read_optional_table(spark, given.company_names)
    backup_migration.ingest_backups(
        _load_backups(spark, given), given.output, assignments_df, companies_df
    )
    return backup_migration.read_file_report(spark, given.output)


def clean(spark: SparkSession, given: Arguments) -> DataFrame:
    """Build the clean layer."""
    if given.tables:
        raw_tables = read_validated_tables(spark, given.tables, given.output)
    else:
        raw_tables = backup_migration.read_itemized_input(spark, given.output)
    clean_layer.clean_and_quarantine(
        spark, raw_tables, given.output, given.rules, given.format
    )
    return quality.compute_control_totals(
        clean_layer.read_clean_layer(spark, given.output)
    )


def generate(spark: SparkSession, given: Arguments) -> DataFrame:
    """Write itemized import files from the clean layer, or summary import files from raw tables."""
    options = _build_run_options(spark, given)
    if given.profile == ITEMIZED_PROFILE.name:
        return itemized_figures(generate_itemized(spark, given.output, options))
    if given.tables:
        raw_tables = read_validated_tables(spark, given.tables, given.output)
    else:
        raw_tables = backup_migration.read_summary_input(spark, given.output)
    return summary_figures(generate_summary(spark, raw_tables, given.output, options))


def files(spark: SparkSession, given: Arguments) -> DataFrame:
    """List each company's completed import files in the required load order."""
    index_df = ImportFolder(spark, given.output, PROFILES[given.profile]).index()
    return index_df.orderBy("company_id", "load_order", "file_no")


def audit(spark: SparkSession, given: Arguments) -> DataFrame:
    """Validate the tags, nesting and values of generated import files."""
    folder = ImportFolder(spark, given.output, PROFILES[given.profile])
    return file_audit.check_structure(
        folder, _read_optional_table(spark, given.company_names)
    )


def post(spark: SparkSession, given: Arguments) -> None:
    """Write the voucher, posting and bill allocation tables from the clean layer."""
    write_posting_tables(
        spark, clean_layer.read_clean_layer(spark, given.output), given.output
    )


def report(spark: SparkSession, given: Arguments) -> None:
    """Write all checks and reports from the clean layer and the posting tables."""
    write_reports(spark, given.output, given.cutoff, given.report_date or given.cutoff)


def import_masters(spark: SparkSession, given: Arguments) -> None:
    """Merge the clean layer's accounts, customers and vendors into the books."""
    layer = clean_layer.read_clean_layer(spark, given.output)
    books = Books(spark, given.books)
    book_imports.import_all_masters(
        books, layer, MasterMode(given.existing), given.export_id
    )


def import_export(spark: SparkSession, given: Arguments) -> DataFrame:
    """Import the clean layer into the books, rejecting vouchers that fail validation."""
    layer = clean_layer.read_clean_layer(spark, given.output)
    books = Books(spark, given.books)
    return book_imports.validate_and_import(
        books, layer, given.export_id, given.test_run
    ).counts


def import_feed(spark: SparkSession, given: Arguments) -> DataFrame:
    """Import invoices from subsequent exports into the books."""
    feed_df = spark.read.schema(tables.FEED_SCHEMA).parquet(given.feed)
    lines_df = imports.clean_feed_lines(feed_df, given.rules)
    mode = book_imports.VOUCHER_MODES[given.mode]
    return book_imports.import_versions(Books(spark, given.books), lines_df, mode)


def import_files(spark: SparkSession, given: Arguments) -> DataFrame:
    """Validate the landed XML voucher files and load valid vouchers into the books."""
    books = Books(spark, given.books)
    landed_files = tables.read_import_files(spark, given.tables)
    companies_df = tables.read_companies(spark, given.tables)
    candidates = file_imports.Offers(landed_files, given.tag_prefix, companies_df)
    mode = file_imports.FileMode(given.mode.replace("-", "_"))
    return file_imports.summarize_import(
        books, file_imports.import_candidates(books, candidates, mode)
    )


def repair(spark: SparkSession, given: Arguments) -> DataFrame:
    """Map or create ledgers that were missing during import and retry the affected vouchers."""
    return repair_and_reimport(Books(spark, given.books), given.rules)


def signoff(spark: SparkSession, given: Arguments) -> DataFrame:
    """Run the import against test books and report which companies are ready to go live."""
    layer = clean_tables(
        read_validated_tables(spark, given.tables, given.output), given.rules
    )
    return sign_off(spark, layer, given.output, given.cutoff)


def delta(spark: SparkSession, given: Arguments) -> DataFrame:
    """Write incremental import files for invoices added or changed in subsequent exports."""
    migrated_df = clean_layer.read_clean_layer(spark, given.output)(INVOICES)
    feed_df = spark.read.schema(tables.FEED_SCHEMA).parquet(given.feed)
    options = RunOptions(rules=given.rules, entries_per_file=given.entries_per_file)
    return generate_delta(migrated_df, feed_df, f"{given.output}/delta", options)[1]


def copy_books(spark: SparkSession, given: Arguments) -> None:
    """Copy the source books to the target for backup, restore or compaction."""
    Books(spark, given.books).copy_from(Books(spark, given.source))


def stream(spark: SparkSession, given: Arguments) -> None:
    """Run a streaming job that updates a table in the books as files arrive."""
    start_query, schemas = STREAMS[given.job]
    streams = [
        read_file_stream(spark, input_dir, schema, given.files_per_batch)
        for input_dir, schema in zip(given.inboxes, schemas, strict=True)
    ]
    start_query(
        *streams, Books(spark, given.books), given.rules, given.interval
    ).awaitTermination()


def watch_backups(spark: SparkSession, given: Arguments) -> None:
    """Update each backup's completeness status as its files arrive."""
    listing_df = read_file_stream(
        spark, given.inbox, tables.BACKUP_LISTING_SCHEMA, given.files_per_batch
    )
    keep_backup_status(
        listing_df, Books(spark, given.books), given.interval
    ).awaitTermination()


def query(spark: SparkSession, given: Arguments) -> DataFrame:
    """Run a built-in check or report on the landing tables."""
    return get_catalog()[given.name](spark, given.tables)


def _read_rules(path: str) -> Rules:
    return Rules.from_json(Path(path).read_text(encoding="utf-8"))


ARGUMENTS = {
    "backups": {"help": "where the backups are"},
    "output": {"help": "the folder that holds all stages of the migration"},
    "cutoff": {
        "type": dt.date.fromisoformat,
        "help": "the last day that balances include",
    },
    "books": {"help": "the folder of the target books"},
    "source": {"help": "the books to copy from"},
    "feed": {"help": "Parquet files with the invoice lines of later exports"},
    "tables": {"help": "the folder of landed export tables"},
    "name": {
        "choices": sorted(get_catalog()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "job": {"choices": list(STREAMS)},
    "inbox": {"help": "the folder in which Parquet files arrive"},
    "inboxes": {
        "nargs": "+",
        "help": "where Parquet files arrive; invoices before payments",
    },
    "--layout": {"choices": list(BACKUP_READERS), "default": "folder"},
    "--profile": {"choices": list(PROFILES), "default": ITEMIZED_PROFILE.name},
    "--tables": {
        "help": "read landed tables from this folder instead of the ingested backups"
    },
    "--format": {"choices": ["parquet", "csv"], "default": "parquet"},
    "--resume": {
        "action": "store_true",
        "help": "keep the file sets that are finished",
    },
    "--through": {"type": int, "help": "stop after the file set with this load order"},
    "--entries-per-file": {"type": int, "default": ENTRIES_PER_FILE},
    "--company-names": {"help": "Parquet files with company_id and company_name"},
    "--by-hand": {
        "help": "Parquet files with the company_id of each backup, by its name or id"
    },
    "--as-identified": {
        "action": "store_true",
        "help": "use the assignments that identify wrote",
    },
    "--tag-prefix": {
        "default": TAG_PREFIX,
        "help": "what the target's own tags begin with",
    },
    "--report-date": {
        "type": dt.date.fromisoformat,
        "help": "age bills at this day instead",
    },
    "--existing": {
        "choices": [mode.value for mode in MasterMode],
        "default": "combine",
    },
    "--mode": {"choices": list(book_imports.VOUCHER_MODES), "default": "add-new"},
    "--export-id": {"default": "original", "help": "masters are imported once per id"},
    "--test-run": {
        "action": "store_true",
        "help": "validate, but leave the books untouched",
    },
    "--interval": {
        "help": "such as '5 minutes'; without it, stop when all files are processed"
    },
    "--files-per-batch": {"type": int},
    "--rules": {
        "type": _read_rules,
        "default": DEFAULT_RULES,
        "help": "a JSON file of rules",
    },
    "--save": {
        "help": "write the result to this new Parquet folder instead of showing its top"
    },
}
_WRITE_OPTIONS = (
    "--profile",
    "--resume",
    "--through",
    "--entries-per-file",
    "--company-names",
)
_STREAMING_OPTIONS = ("--interval", "--files-per-batch")

COMMANDS: dict[Command, Sequence[str]] = {
    identify: (
        "backups",
        "output",
        "--layout",
        "--company-names",
        "--by-hand",
        "--save",
    ),
    verify: ("backups", "--layout", "--save"),
    migrate: (
        "backups",
        "output",
        "--layout",
        "--as-identified",
        *_WRITE_OPTIONS,
        "--rules",
        "--save",
    ),
    ingest: (
        "backups",
        "output",
        "--layout",
        "--as-identified",
        "--company-names",
        "--save",
    ),
    clean: ("output", "--tables", "--format", "--rules", "--save"),
    generate: ("output", "--tables", *_WRITE_OPTIONS, "--rules", "--save"),
    files: ("output", "--profile", "--save"),
    audit: ("output", "--profile", "--company-names", "--save"),
    post: ("output",),
    report: ("output", "cutoff", "--report-date"),
    import_masters: ("output", "books", "--existing", "--export-id"),
    import_export: ("output", "books", "--test-run", "--export-id", "--save"),
    import_feed: ("feed", "books", "--mode", "--rules", "--save"),
    import_files: ("tables", "books", "--mode", "--tag-prefix", "--save"),
    repair: ("books", "--rules", "--save"),
    signoff: ("tables", "output", "cutoff", "--rules", "--save"),
    delta: ("feed", "output", "--entries-per-file", "--rules", "--save"),
    copy_books: ("source", "books"),
    stream: ("job", "books", "inboxes", *_STREAMING_OPTIONS, "--rules"),
    watch_backups: ("books", "inbox", *_STREAMING_OPTIONS),
    query: ("name", "tables", "--save"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI argument parser."""
    parser = argparse.ArgumentParser(prog="ledgerlift", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting that overrides this library's own",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show or save its result."""
    given = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerlift").setLevel(logging.INFO)
    overrides = dict(setting.split("=", 1) for setting in given.conf)
    result_df = given.command(
        SparkSession.getActiveSession() or build_session(overrides), given
    )
    if result_df is None:
        return
    if given.save:
        result_df.write.parquet(given.save)
    else:
        result_df.show(truncate=60)
