WITH tx AS (
    SELECT * REPLACE (timezone('UTC', "timestamp") AS "timestamp")
    FROM bank_transactions
    WHERE transaction_id IS NOT NULL AND "timestamp" IS NOT NULL
      AND sender_account_id IS NOT NULL AND amount IS NOT NULL
),
r AS (
    SELECT tx.transaction_id, a.account_id, tx."timestamp",
           CASE WHEN tx.transaction_type = 'CREDIT' THEN tx.amount ELSE -tx.amount END AS signed_amount
    FROM tx LEFT JOIN bank_accounts a ON a.account_id = tx.sender_account_id
),
b AS (
    SELECT *, CAST(sum(signed_amount) OVER (PARTITION BY account_id ORDER BY "timestamp"
                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20, 2)) AS running_balance
    FROM r
)
SELECT account_id,
       arg_min(running_balance, "timestamp") AS current_balance,
       max(running_balance) AS highest_balance,
       min(running_balance) AS lowest_balance,
       CAST(sign(sum(running_balance)) * ((CAST(abs(sum(running_balance)) * 100 AS HUGEINT) * 20000 + count(running_balance)) // (2 * count(running_balance))) AS DOUBLE) / 1e6 AS avg_balance,
       max("timestamp") AS last_updated
FROM b GROUP BY account_id
