-- Open bills by age on 31 March 2025, and each party's rank.
SELECT *, rank() OVER (PARTITION BY company_id, side ORDER BY outstanding DESC) AS party_rank
FROM (
    SELECT company_id, side, party_name, count(*) AS open_bills, sum(due) AS outstanding,
        sum(if(age <= 30, due, 0)) AS up_to_30,
        sum(if(age > 30 AND age <= 60, due, 0)) AS days_31_60,
        sum(if(age > 60 AND age <= 90, due, 0)) AS days_61_90,
        sum(if(age > 90, due, 0)) AS over_90, sum(if(age IS NULL, due, 0)) AS undated
    FROM (
        SELECT *, outstanding AS due, DATE '2025-03-31' - bill_date AS age
        FROM outstanding_bills WHERE status = 'open'
    )
    GROUP BY ALL
)
