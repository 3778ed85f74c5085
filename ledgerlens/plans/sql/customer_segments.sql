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
c AS (SELECT *, CASE WHEN income IS NULL THEN 'Unknown' WHEN income < 20000 THEN 'Low'
                     WHEN income < 70000 THEN 'Medium' ELSE 'High' END AS income_category FROM e)
SELECT customer_id, full_name, income_category, customer_segment,
       CAST(count(*) AS BIGINT) AS total_transactions,
       CAST(sum(amount) AS DECIMAL(20, 2)) AS total_amount,
       CAST(sign(sum(amount)) * ((CAST(abs(sum(amount)) * 100 AS HUGEINT) * 20000 + count(amount)) // (2 * count(amount))) AS DOUBLE) / 1e6 AS avg_transaction_amount,
       quantile_disc(amount, 0.5) AS median_transaction_amount,
       CASE WHEN count(*) > 100 THEN 'High' WHEN count(*) > 50 THEN 'Medium' ELSE 'Low' END
           AS transaction_frequency
FROM c GROUP BY customer_id, full_name, income_category, customer_segment
