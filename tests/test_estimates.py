"""Tests that approximate aggregates stay within their error bounds."""

from collections import defaultdict

import pytest

from ledgerlift.operators.estimates import QUANTILES
from ledgerlift.queries.reports import approx_migration_volume, approx_voucher_quantiles
from tests.compare import stated
from tests.exports import write_export


@pytest.fixture(params=["larger", "unruly", "huge amounts"])
def data_dir(request, data_root, unruly_dir, tmp_path):
    if request.param == "huge amounts":
        amounts = ["9999999999999999.99", "1234567890123456.78", "1234567890123456.79"]
        lines = [{"journal_number": amount, "debit": amount} for amount in amounts]
        return write_export(tmp_path, journal_lines=lines)
    return unruly_dir if request.param == "unruly" else str(data_root / "sf0.01")


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for leg in stated("postings_all", data_dir).to_pylist():
        month = f"{leg['voucher_date']:%Y-%m}" if leg["voucher_date"] else "unknown"
        for group_key in (
            (leg["voucher_type"], month),
            (leg["voucher_type"], "all"),
            ("all", "all"),
        ):
            groups[group_key].append((leg["company_id"], leg["ledger"]))

    rows = approx_migration_volume(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for row in rows:
        legs = groups[row[:2]]
        companies = {company_id for company_id, _ in legs}
        ledgers = {leg for leg in legs if leg[1] is not None}
        assert row.legs == len(legs)
        assert row.companies == pytest.approx(len(companies), rel=0.05, abs=2)
        assert row.ledgers == pytest.approx(len(ledgers), rel=0.05, abs=2)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for header in stated("voucher_headers", data_dir).sort_by("amount").to_pylist():
        for company_id in (header["company_id"], None):
            groups[company_id, header["voucher_type"]].append(header["amount"])

    rows = approx_voucher_quantiles(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        amounts = groups[row[:2]]
        assert (row.vouchers, row.largest) == (len(amounts), amounts[-1])
        assert row.p50 <= row.p90 <= row.p99
        for name, quantile in QUANTILES.items():
            ranks = [
                rank
                for rank, amount in enumerate(amounts, start=1)
                if amount == row[name]
            ]
            tolerance = 0.005 * len(amounts) + 1
            assert any(
                abs(rank - quantile * len(amounts)) <= tolerance for rank in ranks
            )
