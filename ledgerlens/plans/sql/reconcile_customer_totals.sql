WITH owners AS (
  SELECT id, count(*) AS n FROM bank_customers GROUP BY id
), known AS (
  SELECT a.account_id, CAST(sum(coalesce(o.n, 1)) AS BIGINT) AS copies, count(o.n) AS owned
  FROM bank_accounts a LEFT JOIN owners o ON a.customer_id = o.id
  GROUP BY a.account_id
), sent AS (
  SELECT sender_account_id, count(*) AS transactions, CAST(sum(amount) AS DECIMAL(20,2)) AS amount
  FROM bank_transactions
  WHERE transaction_id IS NOT NULL AND "timestamp" IS NOT NULL AND sender_account_id IS NOT NULL AND amount IS NOT NULL
  GROUP BY sender_account_id
)
SELECT s.sender_account_id,
       CASE WHEN k.account_id IS NULL THEN 'unknown account' WHEN k.owned = 0 THEN 'unknown owner'
            WHEN k.copies > 1 THEN 'counted repeatedly' ELSE 'ok' END AS status,
       s.transactions, s.amount, coalesce(k.copies, 1) AS copies,
       CAST(s.amount * coalesce(k.copies, 1) AS DECIMAL(20,2)) AS reported_amount
FROM sent s LEFT JOIN known k ON s.sender_account_id = k.account_id
