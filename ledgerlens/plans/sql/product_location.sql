WITH tx AS (
    SELECT * REPLACE (timezone('UTC', "timestamp") AS "timestamp")
    FROM bank_transactions
    WHERE transaction_id IS NOT NULL AND "timestamp" IS NOT NULL
      AND sender_account_id IS NOT NULL AND amount IS NOT NULL
)
SELECT product_name, location, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(sum(amount) AS DECIMAL(20, 2)) AS total_amount,
       CAST(sign(sum(amount)) * ((CAST(abs(sum(amount)) * 100 AS HUGEINT) * 20000 + count(amount)) // (2 * count(amount))) AS DOUBLE) / 1e6 AS avg_amount,
       CAST(count(DISTINCT sender_account_id) AS BIGINT) AS unique_customers,
       max("timestamp") AS last_transaction_time
FROM tx WHERE product_name IS NOT NULL GROUP BY ALL
