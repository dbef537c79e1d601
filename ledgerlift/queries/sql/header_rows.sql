-- The first row of each voucher.
SELECT * FROM voucher_rows WHERE row_id = header_row
