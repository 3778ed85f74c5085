WITH pay AS (
  SELECT sender_account_id AS p, receiver_account_id AS q, count(*) AS n, sum(amount) AS s,
         min("timestamp") AS f, max("timestamp") AS l
  FROM bank_transactions
  WHERE transaction_id IS NOT NULL AND "timestamp" IS NOT NULL AND amount > 0
    AND sender_account_id <> receiver_account_id
  GROUP BY ALL
)
SELECT a.p AS account_1, a.q AS account_2, CAST(NULL AS VARCHAR) AS account_3, a.n + b.n AS payments,
       CAST(least(a.s, b.s) AS DECIMAL(20,2)) AS returned_amount,
       least(a.f, b.f) AS first_payment_at, greatest(a.l, b.l) AS last_payment_at
FROM pay a JOIN pay b ON a.q = b.p AND b.q = a.p
WHERE a.p < a.q
UNION ALL
SELECT a.p, b.p, c.p, a.n + b.n + c.n, CAST(least(a.s, b.s, c.s) AS DECIMAL(20,2)),
       least(a.f, b.f, c.f), greatest(a.l, b.l, c.l)
FROM pay a JOIN pay b ON a.q = b.p JOIN pay c ON b.q = c.p AND c.q = a.p
WHERE a.p < b.p AND a.p < c.p
