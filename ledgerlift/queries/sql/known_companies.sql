-- The companies that occur in any of the nine tables.
SELECT company_id FROM account_chart
UNION SELECT company_id FROM customer_contacts
UNION SELECT company_id FROM vendor_contacts
UNION SELECT company_id FROM transaction_rows
