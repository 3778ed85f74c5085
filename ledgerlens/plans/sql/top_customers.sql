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
g AS (SELECT customer_id, full_name, CAST(sum(amount) AS DECIMAL(20, 2)) AS total_amount
      FROM e GROUP BY customer_id, full_name)
SELECT customer_id, full_name, total_amount,
       CAST(row_number() OVER (ORDER BY total_amount DESC, customer_id ASC NULLS LAST,
                                        full_name ASC NULLS LAST) AS INTEGER) AS rank
FROM g
QUALIFY rank <= 10
ORDER BY rank
