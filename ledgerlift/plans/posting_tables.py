"""The posting job: write vouchers, legs and bill allocations for the checks and reports."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.concurrency import run_concurrently
from ledgerlift.entities import TableLoader
from ledgerlift.functions import cells
from ledgerlift.functions.sql import literal
from ledgerlift.operators import vouchers
from ledgerlift.operators.frames import with_columns
from ledgerlift.sinks.tables import read_table, write_table

POSTING_TABLES = {
    "vouchers": vouchers.all_vouchers,
    "postings": vouchers.all_postings,
    "bill_allocations": vouchers.bill_allocations,
}


def write_posting_tables(
    spark: SparkSession, load_clean: TableLoader, output: str
) -> dict[str, int]:
    """Write the three tables to ``<output>/posted`` by month and company; return row counts."""

    def write_posting_table(name: str) -> tuple[str, int]:
        df = with_columns(
            POSTING_TABLES[name](load_clean),
            voucher_month=cells.format_month("voucher_date"),
        )
        return name, write_table(
            df,
            f"{output}/posted/{name}",
            order=["voucher_type", "header_row"],
            partition_by=["voucher_month"],
        )

    return dict(run_concurrently(spark, write_posting_table, POSTING_TABLES))


def read_posting_table(
    spark: SparkSession,
    output: str,
    name: str,
    company_id: int | None = None,
    month: str | None = None,
) -> DataFrame:
    """Read a posting table, optionally filtered by company and ``yyyy-MM`` month."""
    df = read_table(spark, f"{output}/posted/{name}", company_id)
    if month is not None:
        df = df.filter(f"voucher_month = {literal(month)}")
    return df.drop("voucher_month")
