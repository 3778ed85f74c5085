WITH tx AS (
    SELECT * REPLACE (timezone('UTC', "timestamp") AS "timestamp")
    FROM bank_transactions
    WHERE transaction_id IS NOT NULL AND "timestamp" IS NOT NULL
      AND sender_account_id IS NOT NULL AND amount IS NOT NULL
)
SELECT sender_account_id, CAST("timestamp" AS DATE) AS transaction_date,
       CAST(count(*) AS BIGINT) AS daily_transaction_count,
       CAST(sum(amount) AS DECIMAL(20, 2)) AS daily_transaction_amount,
       count(*) > 3 OR sum(amount) > 50000.00 AS is_fraud
FROM tx GROUP BY ALL
