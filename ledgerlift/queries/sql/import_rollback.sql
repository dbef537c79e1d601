-- The sales books before and after a replacing import, and once restored.
SELECT company_id, stage, count(DISTINCT guid) AS vouchers, count(*) AS legs,
    -sum(amount) FILTER (role = 'party') AS invoiced
FROM (
    SELECT *, unnest(['before', 'restored']) AS stage FROM post_sales
    UNION ALL BY NAME SELECT *, 'after' AS stage FROM merge_replace
)
GROUP BY ALL
