SELECT 'accounts' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM bank_accounts
UNION ALL
SELECT 'customers', CAST(count(*) AS BIGINT) FROM bank_customers
