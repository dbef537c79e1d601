"""Ledger groups in the target books and the account types mapped to them."""

PRIMARY = "Primary"
DUTIES = "Duties & Taxes"
SUSPENSE = "Suspense A/c"
DEBTORS = "Sundry Debtors"
CREDITORS = "Sundry Creditors"

# Ledgers in these groups track balances per bill.
PARTY_GROUPS = (DEBTORS, CREDITORS)

# Account types by ledger group in the itemized profile. Unmapped types default to suspense.
ITEMIZED_GROUPS = {
    "Current Assets": ("Asset", "Other Current Asset", "Other Asset"),
    "Bank Accounts": ("Bank",),
    "Cash-in-Hand": ("Cash",),
    "Stock-in-Hand": ("Stock",),
    "Indirect Expenses": ("Expense",),
    "Direct Expenses": ("Cost of Goods Sold", "Stock Adjustment Account"),
    "Capital Account": ("Equity",),
    "Reserves & Surplus": ("Retained Earnings",),
    "Indirect Incomes": ("Income", "Other Income"),
    "Current Liabilities": ("Liability", "Other Current Liability", "Other Liability"),
    "Sundry Debtors": ("Account Receivable",),
    "Sundry Creditors": ("Account Payable",),
    "Fixed Assets": ("Fixed Asset", "Long Term Asset"),
    "Loans (Liability)": ("Loan (Liability)", "Long Term Liability"),
    "Duties & Taxes": (
        "Cess",
        "TDS Receivable",
        "TDS Payable",
        "CGST",
        "SGST",
        "IGST",
        "Service Tax",
        "Professional Tax",
        "TCS",
        "Advance Tax",
        "Statutory",
    ),
    "Secured Loans": ("Secured Loan",),
    "Unsecured Loans": ("Unsecured Loan",),
    "Provisions": ("Provisions",),
    "Branch / Divisions": ("Branch / Division",),
    "Loans & Advances (Asset)": ("Loan & Advance (Asset)",),
}

# Account types by ledger group in the summary profile. Unmapped types default to suspense.
SUMMARY_GROUPS = {
    "Cash-in-Hand": ("Cash",),
    "Bank Accounts": ("Bank",),
    "Stock-in-Hand": ("Stock",),
    "Current Assets": ("Other Current Asset", "Other Asset"),
    "Fixed Assets": ("Fixed Asset",),
    "Current Liabilities": ("Other Current Liability", "Other Liability"),
    "Bank OD A/c": ("Credit Card",),
    "Loans (Liability)": ("Long Term Liability",),
    "Capital Account": ("Equity",),
    "Direct Incomes": ("Income",),
    "Indirect Incomes": ("Other Income",),
    "Direct Expenses": ("Expense",),
    "Purchase Accounts": ("Cost of Goods Sold",),
    "Indirect Expenses": ("Other Expense",),
}

# Groups that exist by default in new target books. Any other group is created under PRIMARY.
PREDEFINED_GROUPS = (
    "Capital Account",
    "Loans (Liability)",
    "Fixed Assets",
    "Investments",
    "Current Assets",
    "Current Liabilities",
    "Suspense A/c",
    "Sales Accounts",
    "Purchase Accounts",
    "Direct Incomes",
    "Direct Expenses",
    "Indirect Incomes",
    "Indirect Expenses",
    "Bank Accounts",
    "Cash-in-Hand",
    "Duties & Taxes",
    "Stock-in-Hand",
    "Branch / Divisions",
    "Reserves & Surplus",
    "Secured Loans",
    "Unsecured Loans",
    "Provisions",
    "Loans & Advances (Asset)",
)

# Financial statement classification of each group. Unlisted groups are treated as liabilities.
GROUP_NATURES = {
    "Sales Accounts": "income",
    "Direct Incomes": "income",
    "Indirect Incomes": "income",
    "Purchase Accounts": "expense",
    "Direct Expenses": "expense",
    "Indirect Expenses": "expense",
    "Current Assets": "asset",
    "Bank Accounts": "asset",
    "Cash-in-Hand": "asset",
    "Stock-in-Hand": "asset",
    "Fixed Assets": "asset",
    "Sundry Debtors": "asset",
    "Loans & Advances (Asset)": "asset",
    "Investments": "asset",
}
