-- Clean customers and vendors together.
SELECT 'customer' AS party_type, 'Sundry Debtors' AS parent_group, * FROM clean_customers
UNION ALL BY NAME
SELECT 'vendor' AS party_type, 'Sundry Creditors' AS parent_group, * FROM clean_vendors
