WITH tx AS (
    SELECT * REPLACE (timezone('UTC', "timestamp") AS "timestamp")
    FROM bank_transactions
    WHERE transaction_id IS NOT NULL AND "timestamp" IS NOT NULL
      AND sender_account_id IS NOT NULL AND amount IS NOT NULL
)
SELECT sender_account_id, CAST(year("timestamp") AS INTEGER) AS year,
       CAST(month("timestamp") AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS monthly_transactions,
       CAST(sum(amount) AS DECIMAL(20, 2)) AS monthly_volume,
       CAST(count(DISTINCT transaction_type) AS BIGINT) AS transaction_type_diversity,
       first(device_type ORDER BY "timestamp", transaction_id) AS primary_device,
       CAST(count(device_type) AS BIGINT) AS device_usage_count
FROM tx GROUP BY ALL
