-- Journal lines, typed.
SELECT row_id, company_id, as_text(journal_number) AS journal_number,
    as_date(journal_date) AS journal_date,
    as_text(COLUMNS(['status', 'notes', 'item_order', 'account', 'description'])),
    as_number(COLUMNS(['debit', 'credit']))
FROM journal_lines
