WITH paid AS (
  SELECT transaction_id, sender_account_id, "timestamp", amount
  FROM bank_transactions
  WHERE transaction_id IS NOT NULL AND "timestamp" IS NOT NULL AND sender_account_id IS NOT NULL AND amount > 0
), history AS (
  SELECT *, count(*) OVER w AS n, sum(CAST(amount * 100 AS HUGEINT)) OVER w AS cents
  FROM paid
  WINDOW w AS (PARTITION BY sender_account_id ORDER BY "timestamp"
               RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT transaction_id, sender_account_id, "timestamp", amount, n AS history_count,
       CAST((cents * 20000 + n) // (2 * n) AS DECIMAL(20,0)) * 0.000001 AS history_average
FROM history
WHERE n >= 5 AND CAST(amount * 100 AS HUGEINT) * n > 10 * cents
