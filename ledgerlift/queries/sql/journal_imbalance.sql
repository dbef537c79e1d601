-- Journals whose sides differ.
SELECT company_id, journal_number, count(*) AS line_count, sum(debit) AS total_debit,
    sum(credit) AS total_credit, total_debit - total_credit AS difference
FROM clean_journals
WHERE journal_number IS NOT NULL
GROUP BY company_id, journal_number
HAVING abs(difference) > 0.01
