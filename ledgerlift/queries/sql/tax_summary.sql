-- Posted tax with all subtotals.
SELECT company_id, ledger, tax_month, place_code, count(*) AS legs, -sum(book_amount) AS tax_due
FROM (
    SELECT company_id, ledger, book_amount, as_month(legs.voucher_date) AS tax_month,
        coalesce(as_state_code(coalesce(place_of_supply, destination_of_supply)), 'unknown')
            AS place_code
    FROM postings_all AS legs JOIN header_rows USING (voucher_type, header_row, company_id)
    WHERE role LIKE '_gst'
)
GROUP BY company_id, CUBE (ledger, tax_month, place_code)
