-- Ledger balances from the latest version of each invoice in the feed.
SELECT company_id, ledger, count(*) AS legs, sum(if(amount < 0, -amount, 0)) AS debit,
    sum(if(amount > 0, amount, 0)) AS credit, -sum(amount) AS balance
FROM merge_replace WHERE exported_at IS NOT NULL
GROUP BY ALL
