WITH tx AS (
    SELECT * REPLACE (timezone('UTC', "timestamp") AS "timestamp")
    FROM bank_transactions
    WHERE transaction_id IS NOT NULL AND "timestamp" IS NOT NULL
      AND sender_account_id IS NOT NULL AND amount IS NOT NULL
),
t AS (SELECT sender_account_id, "timestamp",
             CASE WHEN hour("timestamp") BETWEEN 9 AND 17 THEN amount ELSE 0 END AS business, CASE WHEN hour("timestamp") BETWEEN 18 AND 23 THEN amount ELSE 0 END AS evening, CASE WHEN hour("timestamp") BETWEEN 0 AND 8 THEN amount ELSE 0 END AS early
      FROM tx)
SELECT sender_account_id,
       CAST(sign(sum(business)) * ((CAST(abs(sum(business)) * 100 AS HUGEINT) * 20000 + count(business)) // (2 * count(business))) AS DOUBLE) / 1e6 AS avg_business_hour_amount,
       CAST(sign(sum(evening)) * ((CAST(abs(sum(evening)) * 100 AS HUGEINT) * 20000 + count(evening)) // (2 * count(evening))) AS DOUBLE) / 1e6 AS avg_evening_amount,
       CAST(sign(sum(early)) * ((CAST(abs(sum(early)) * 100 AS HUGEINT) * 20000 + count(early)) // (2 * count(early))) AS DOUBLE) / 1e6 AS avg_early_morning_amount,
       max("timestamp") AS last_transaction_time
FROM t GROUP BY sender_account_id
