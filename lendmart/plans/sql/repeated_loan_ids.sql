WITH numbered AS (
    SELECT *, translate(trim(loan_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS normalized_id,
           row(*COLUMNS(* EXCLUDE (loan_key, loan_id))) AS details
    FROM loans
)
SELECT normalized_id, count(*) AS copies, first_loan_key,
       sum(loan_amount_usd) FILTER (loan_key > first_loan_key) AS surplus_amount_usd,
       count(DISTINCT details) > 1 AS conflicting
FROM (SELECT *, min(loan_key) OVER (PARTITION BY normalized_id) AS first_loan_key FROM numbered)
WHERE normalized_id <> ''
GROUP BY ALL
HAVING copies > 1
