WITH tx AS (
    SELECT * REPLACE (timezone('UTC', "timestamp") AS "timestamp")
    FROM bank_transactions
    WHERE transaction_id IS NOT NULL AND "timestamp" IS NOT NULL
      AND sender_account_id IS NOT NULL AND amount IS NOT NULL
),
e AS (
    SELECT tx.*, a.account_id, a.customer_id, c.full_name, c.income, c.customer_segment
    FROM tx LEFT JOIN bank_accounts a ON a.account_id = tx.sender_account_id
            LEFT JOIN bank_customers c ON c.id = a.customer_id
),
g AS (SELECT *, CAST(floor(epoch("timestamp")) AS BIGINT)
                - lag(CAST(floor(epoch("timestamp")) AS BIGINT))
                  OVER (PARTITION BY customer_id ORDER BY "timestamp", full_name NULLS LAST) AS gap
      FROM e)
SELECT customer_id, full_name,
       avg(hour("timestamp")) AS avg_activity_hour,
       avg(gap) AS avg_time_between_transactions,
       min("timestamp") AS first_transaction_time,
       max("timestamp") AS last_transaction_time,
       CAST(count(*) AS BIGINT) AS total_transactions,
       CAST(sum(amount) AS DECIMAL(20, 2)) AS total_amount
FROM g GROUP BY customer_id, full_name
