WITH tx AS (
    SELECT * REPLACE (timezone('UTC', "timestamp") AS "timestamp")
    FROM bank_transactions
    WHERE transaction_id IS NOT NULL AND "timestamp" IS NOT NULL
      AND sender_account_id IS NOT NULL AND amount IS NOT NULL
),
m AS (SELECT *, CAST(year("timestamp") AS INTEGER) AS year, CAST(month("timestamp") AS INTEGER) AS month
      FROM tx),
d AS (SELECT sender_account_id, year, month, device_type, count(*) AS uses
      FROM m WHERE device_type IS NOT NULL GROUP BY ALL),
top AS (SELECT sender_account_id, year, month,
               first(device_type ORDER BY uses DESC, device_type) AS primary_device
        FROM d GROUP BY ALL)
SELECT m.sender_account_id, m.year, m.month,
       CAST(count(*) AS BIGINT) AS monthly_transactions,
       CAST(sum(amount) AS DECIMAL(20, 2)) AS monthly_volume,
       CAST(count(DISTINCT transaction_type) AS BIGINT) AS transaction_type_diversity,
       any_value(top.primary_device) AS primary_device,
       CAST(count(device_type) AS BIGINT) AS device_usage_count
FROM m LEFT JOIN top ON top.sender_account_id = m.sender_account_id AND top.year = m.year
                     AND top.month = m.month
GROUP BY m.sender_account_id, m.year, m.month
