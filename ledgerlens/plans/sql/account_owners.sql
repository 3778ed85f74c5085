SELECT a.account_id, a.customer_id, c.full_name
FROM bank_accounts a LEFT JOIN bank_customers c ON c.id = a.customer_id
