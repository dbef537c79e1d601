"""Incremental job: write import files with only the invoices that later exports added or changed.

Each run produces one *delivery*, in ``<output>/delivery-000001`` and so on. Its contents are first
committed to ``<output>/delivered`` and the files are written from that state, so an interrupted
run completes the same delivery on restart, even if new data has arrived in the meantime.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from ledgerlift.concurrency import run_concurrently
from ledgerlift.entities import INVOICES
from ledgerlift.envelopes import VOUCHERS_REPORT, itemized_envelope
from ledgerlift.functions import xml
from ledgerlift.operators import imports, itemized_xml, vouchers
from ledgerlift.operators.cleaning import build_clean_table
from ledgerlift.operators.frames import aggregate, with_columns, union_all
from ledgerlift.operators.imports import INVOICE_KEY
from ledgerlift.operators.skew import lookup
from ledgerlift.plans.import_folder import (
    DEFAULT_OPTIONS,
    FileSet,
    ImportFolder,
    Profile,
    RunOptions,
)
from ledgerlift.rules import Rules
from ledgerlift.sinks.books import Books, BookTable, Change
from ledgerlift.sinks.tables import write_table
from ledgerlift.storage import stage
from ledgerlift.voucher_types import SALES

_VERSION_COLUMNS = {
    "company_id": "bigint",
    "invoice_id": "bigint",
    "exported_at": "timestamp_ntz",
}

DELIVERED_INVOICES = BookTable(
    "invoices", {**_VERSION_COLUMNS, "digest": "string"}, key=INVOICE_KEY
)
PENDING_LINES = BookTable(
    "due_lines", {**INVOICES.landed_columns, **_VERSION_COLUMNS, "file_set": "string"}
)


def _build_file_set(name: str) -> FileSet:
    def build_sections(load_table, rules: Rules):
        file_set_lines = load_table(INVOICES).filter(f"file_set = '{name}'")
        return [itemized_xml.vouchers_of(SALES, lambda _: file_set_lines, rules)]

    return FileSet(name, VOUCHERS_REPORT, build_sections)


DELTA_PROFILE = Profile(
    "delivery", (_build_file_set("new"), _build_file_set("changed")), itemized_envelope
)


def _compute_digests(lines: DataFrame, rules: Rules) -> DataFrame:
    """Compute a ``digest`` of each invoice's XML element content.

    The hashes of the numbered legs are summed, so no task has to hold a whole voucher in memory.
    """
    elements = itemized_xml.vouchers_of(SALES, lambda _: lines, rules)
    header_hashes = elements.heads.selectExpr(
        "company_id",
        "document_id AS invoice_id",
        f"sha2({elements.opening}, 256) AS head",
    )
    leg_hash = (
        f"md5(concat_ws(' ', leg_no, is_debit, amount, nvl({xml.text('ledger')}, '')))"
    )
    legs = with_columns(
        vouchers.post(SALES, lines, {"invoice_id": "invoice_id"}), hash=leg_hash
    )
    hash_sums = (
        f"sum(CAST(conv(substr(hash, {start}, 16), 16, 10) AS decimal(28)))"
        for start in (1, 17)
    )
    body_hashes = aggregate(
        legs, INVOICE_KEY, body=f"concat_ws(' ', {', '.join(hash_sums)})"
    )
    return header_hashes.join(body_hashes.hint("merge"), list(INVOICE_KEY)).selectExpr(
        *INVOICE_KEY, "sha2(concat(head, body), 256) AS digest"
    )


def _plan_delivery(
    state: Books, migrated: DataFrame, feed: DataFrame, rules: Rules
) -> list[Change]:
    """Return the changes that store the next delivery's lines and upsert the delivered versions."""
    lines_with_id = feed.filter("invoice_id IS NOT NULL")
    latest_exports = stage(
        aggregate(lines_with_id, INVOICE_KEY, exported_at="max(exported_at)")
    )
    latest_lines = lookup(
        lines_with_id, latest_exports, list(_VERSION_COLUMNS), how="left_semi"
    )
    lines = stage(latest_lines.dropDuplicates(["company_id", "row_id"]))

    delivered = state.read(DELIVERED_INVOICES, keys=latest_exports)
    untracked_keys = latest_exports.select(*INVOICE_KEY).join(
        delivered, list(INVOICE_KEY), "left_anti"
    )
    original_lines = lookup(migrated, untracked_keys, INVOICE_KEY, how="left_semi")
    latest_digests, original_digests = run_concurrently(
        state.spark,
        lambda df: stage(_compute_digests(df, rules)),
        [build_clean_table(lines, INVOICES, rules), stage(original_lines)],
    )
    previous = union_all([delivered, original_digests]).withColumnsRenamed(
        {"digest": "old_digest", "exported_at": "old_export"}
    )
    versions = latest_exports.join(latest_digests, list(INVOICE_KEY)).join(
        previous, list(INVOICE_KEY), "left"
    )
    current = stage(versions.filter("(exported_at < old_export) IS NOT TRUE"))
    pending = current.filter("NOT digest <=> old_digest").selectExpr(
        *INVOICE_KEY, "IF(old_digest IS NULL, 'new', 'changed') AS file_set"
    )
    upserts = current.filter(
        "NOT (digest <=> old_digest AND exported_at <=> old_export)"
    )
    return [
        Change(
            PENDING_LINES,
            lookup(lines, pending, INVOICE_KEY, how="inner"),
            rewrite=True,
        ),
        Change(DELIVERED_INVOICES, upserts, replacing=upserts),
    ]


def generate_delta(
    migrated: DataFrame,
    feed: DataFrame,
    output: str,
    options: RunOptions = DEFAULT_OPTIONS,
) -> tuple[ImportFolder, DataFrame]:
    """Write the next delivery; return its folder and one row per voucher in it.

    Only the latest export of each invoice in the raw ``feed`` is used. An invoice is ``new`` if it
    is in neither the clean ``migrated`` lines nor an earlier delivery, and ``changed`` if its XML
    element differs from the last delivered version. Exports older than that version are ignored.
    Rows without an invoice id go to ``<output>/quarantine/lines_without_id``.
    """
    spark = feed.sparkSession
    state = Books(spark, f"{output}/delivered")
    completed_count = state.steps("written")
    if state.steps("planned") == completed_count:
        lines_without_id = feed.filter("invoice_id IS NULL").distinct()
        write_table(lines_without_id, f"{output}/quarantine/lines_without_id")
        state.commit(
            _plan_delivery(state, migrated, feed, options.rules),
            "planned",
            completed_count,
        )

    lines = build_clean_table(state.read(PENDING_LINES), INVOICES, options.rules)
    folder = ImportFolder(
        spark,
        output,
        replace(DELTA_PROFILE, name=f"delivery-{completed_count + 1:06d}"),
    )
    folder.write(lambda _: lines, replace(options, resume=True, through=None))
    state.commit([], "written", completed_count)

    written = vouchers.build_headers_with_totals(
        SALES, lines, version=("file_set", *imports.VERSION_COLUMNS)
    )
    summary_columns = ("voucher_number", "voucher_date", "amount", "legs")
    return folder, written.select(
        *imports.GUID_KEY, "file_set", "exported_at", *summary_columns
    )
