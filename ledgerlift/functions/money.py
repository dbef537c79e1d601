"""Exact monetary arithmetic. Individual amounts are decimal(18,2) and totals are decimal(28,2)."""

NULL_AMOUNT = "CAST(NULL AS decimal(18, 2))"
ZERO_TOTAL = "CAST(0 AS decimal(28, 2))"

# Maximum absolute difference at which two amounts are considered equal.
TOLERANCE = "0.01"


def as_total(amount: str) -> str:
    """Cast an amount to the decimal type used for totals, treating null as 0."""
    return f"CAST(coalesce({amount}, 0) AS decimal(28, 2))"


def total(amount: str, where: str | None = None) -> str:
    """Sum ``amount`` over rows matching the optional ``where`` predicate; 0 if none match."""
    return as_total(f"sum(IF({where}, {amount}, NULL))" if where else f"sum({amount})")


def debit_amount(signed_amount: str) -> str:
    """Return a debit-positive amount if it is a debit, otherwise 0."""
    return f"greatest({signed_amount}, 0)"


def credit_amount(signed_amount: str) -> str:
    """Return the absolute value of a debit-positive amount if it is a credit, otherwise 0."""
    return f"greatest(-({signed_amount}), 0)"


def beyond_tolerance(difference: str) -> str:
    """Check whether the absolute difference exceeds the rounding tolerance."""
    return f"(abs({difference}) > {TOLERANCE})"


def format_balance(signed_amount: str) -> str:
    """Format a debit-positive balance as ``1200.00 Dr`` or ``5.00 Cr``; null for 0."""
    suffix = f"CASE WHEN {signed_amount} > 0 THEN ' Dr' WHEN {signed_amount} < 0 THEN ' Cr' END"
    return f"concat(CAST(abs({signed_amount}) AS string), {suffix})"
