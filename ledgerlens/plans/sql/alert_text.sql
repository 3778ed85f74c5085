SELECT sender_account_id, transaction_date,
       '🚨 Fraud Alert 🚨' || chr(10) || 'Account: ' || sender_account_id || chr(10)
       || 'Date: ' || strftime(transaction_date, '%Y-%m-%d') || chr(10)
       || 'Daily Transactions: ' || CAST(daily_count AS VARCHAR) || chr(10)
       || 'Daily Amount: $' || format('{:,.2f}', CAST(daily_amount AS DOUBLE)) AS message
FROM detection_state
