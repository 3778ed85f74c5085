WITH valid AS (
    SELECT *, CAST(date_trunc('month', "timestamp") AS DATE) AS month,
           CASE WHEN transaction_type = 'CREDIT' THEN amount ELSE -amount END AS signed
    FROM bank_transactions
    WHERE transaction_id IS NOT NULL AND "timestamp" IS NOT NULL AND sender_account_id IS NOT NULL AND amount IS NOT NULL
), entry AS (
    SELECT sender_account_id AS account_id, month, signed, coalesce(transaction_fee, 0) AS fee FROM valid
    UNION ALL
    SELECT receiver_account_id, month, -signed, 0 FROM valid WHERE receiver_account_id IS NOT NULL
), calendar AS (
    SELECT account_id, CAST(unnest(generate_series(min(month), (SELECT max(month) FROM valid), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM entry GROUP BY account_id
), monthly AS (
    SELECT account_id, month, count(signed) AS entries,
           coalesce(sum(signed) FILTER (signed > 0), 0) AS money_in,
           coalesce(-sum(signed) FILTER (signed < 0), 0) AS money_out, coalesce(sum(fee), 0) AS fees
    FROM calendar LEFT JOIN entry USING (account_id, month) GROUP BY ALL
), balanced AS (
    SELECT *, sum(money_in - money_out - fees) OVER (PARTITION BY account_id ORDER BY month) AS closing_balance FROM monthly
)
SELECT account_id, month, closing_balance - money_in + money_out + fees AS opening_balance,
       entries, money_in, money_out, fees, closing_balance
FROM balanced
