-- Each backup's root and the expected files in it.
WITH files AS (
    SELECT company_id, file_id, replace(member_path, '\', '/') AS path FROM export_files
), expected AS (
    SELECT company_id, unnest(range(12)) AS turn,
        unnest(['Chart_of_Accounts.csv', 'Invoice.csv', 'Contacts.csv', 'Vendors.csv',
            'Customer_Payment.csv', 'Vendor_Payment.csv', 'Credit_Note.csv', 'Journal.csv',
            'Bill.csv', 'Sales_Order.csv', 'Purchase_Order.csv', 'Item.csv']) AS file_name
    FROM (SELECT DISTINCT company_id FROM files)
), roots AS (
    SELECT company_id, first(left(path, -length(file_name)) ORDER BY turn, file_id) AS folder
    FROM expected JOIN files USING (company_id)
    WHERE suffix(path, '/' || file_name)
    GROUP BY company_id
)
SELECT *, bool_and(present) OVER (PARTITION BY company_id) AS complete
FROM (
    SELECT expected.company_id, file_name, coalesce(folder, '') AS root, max(file_id) AS file_id,
        count(file_id) > 0 AS present
    FROM expected LEFT JOIN roots USING (company_id)
    LEFT JOIN files ON files.company_id = expected.company_id AND path = concat(folder, file_name)
    GROUP BY ALL
)
