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
)
SELECT transaction_id, "timestamp", transaction_type, sender_account_id, receiver_account_id,
       amount, transaction_fee, subtype, device_type, location, product_name, product_amount,
       transaction_message, account_id, customer_id, full_name, income, customer_segment
FROM e
