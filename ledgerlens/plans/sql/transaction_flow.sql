WITH tx AS (
    SELECT * REPLACE (timezone('UTC', "timestamp") AS "timestamp")
    FROM bank_transactions
    WHERE transaction_id IS NOT NULL AND "timestamp" IS NOT NULL
      AND sender_account_id IS NOT NULL AND amount IS NOT NULL
)
SELECT CAST(hour("timestamp") AS INTEGER) AS hour, CAST(dayofweek("timestamp") + 1 AS INTEGER) AS day_of_week,
       transaction_type, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(sum(amount) AS DECIMAL(20, 2)) AS total_amount, max("timestamp") AS last_analyzed
FROM tx GROUP BY ALL
ORDER BY day_of_week, hour
