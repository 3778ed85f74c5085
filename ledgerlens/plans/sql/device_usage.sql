WITH tx AS (
    SELECT * REPLACE (timezone('UTC', "timestamp") AS "timestamp")
    FROM bank_transactions
    WHERE transaction_id IS NOT NULL AND "timestamp" IS NOT NULL
      AND sender_account_id IS NOT NULL AND amount IS NOT NULL
)
SELECT sender_account_id, device_type, CAST(count(*) AS BIGINT) AS transactions_count,
       CAST(sum(amount) AS DECIMAL(20, 2)) AS total_amount, max("timestamp") AS last_used
FROM tx GROUP BY ALL
