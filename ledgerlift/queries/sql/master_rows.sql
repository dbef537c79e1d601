-- All ledger masters, debit positive, with their place in the order of import.
SELECT *, row_number() OVER (ORDER BY source_kind, row_id) AS place
FROM (
    SELECT company_id, ledger_name AS ledger, party_type AS source_kind, row_id, parent_group,
        gstin, email,
        if(party_type = 'vendor', -opening_balance, opening_balance) AS opening_balance
    FROM party_ledgers
    UNION ALL
    SELECT company_id, ledger_name, 'account', row_id, parent_group, NULL, NULL, opening_balance
    FROM account_ledgers
)
