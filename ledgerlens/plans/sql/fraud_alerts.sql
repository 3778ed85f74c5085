WITH RECURSIVE raw AS (
    SELECT kafka_partition, kafka_offset, decode(value) AS payload FROM txn_messages
),
obj AS (
    SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                   THEN CAST(payload AS JSON) END AS j
    FROM raw
),
txt AS (
    SELECT kafka_partition, kafka_offset, payload,
           json_extract_string(j, '$.transaction_id') AS transaction_id,
           json_extract_string(j, '$.timestamp') AS ts_text,
           json_extract_string(j, '$.transaction_type') AS transaction_type,
           json_extract_string(j, '$.sender_account_id') AS sender_account_id,
           json_extract_string(j, '$.receiver_account_id') AS receiver_account_id,
           json_extract_string(j, '$.amount') AS amount_text,
           json_extract_string(j, '$.transaction_fee') AS fee_text,
           json_extract_string(j, '$.subtype') AS subtype,
           json_extract_string(j, '$.device_type') AS device_type,
           json_extract_string(j, '$.location') AS location,
           json_extract_string(j, '$.product_name') AS product_name,
           json_extract_string(j, '$.product_amount') AS product_amount_text,
           json_extract_string(j, '$.transaction_message') AS transaction_message
    FROM obj
),
p AS (
    SELECT kafka_partition, kafka_offset, payload, transaction_id,
           CASE WHEN regexp_matches(ts_text, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$')
                THEN timezone('UTC', try_cast(ts_text AS TIMESTAMPTZ))
                ELSE try_cast(ts_text AS TIMESTAMP) END AS "timestamp",
           transaction_type, sender_account_id, receiver_account_id,
           try_cast(amount_text AS DECIMAL(10, 2)) AS amount,
           try_cast(fee_text AS DECIMAL(10, 2)) AS transaction_fee,
           subtype, device_type, location, product_name,
           try_cast(product_amount_text AS DECIMAL(10, 2)) AS product_amount,
           transaction_message
    FROM txt
),
parsed AS (SELECT *, CAST("timestamp" AS DATE) AS transaction_date FROM p),
v AS (
    SELECT * FROM parsed
    WHERE transaction_id IS NOT NULL AND "timestamp" IS NOT NULL
      AND sender_account_id IS NOT NULL AND amount IS NOT NULL
),
r AS (
    SELECT sender_account_id, transaction_date, "timestamp",
           row_number() OVER w AS n,
           sum(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
    FROM v
    WINDOW w AS (PARTITION BY sender_account_id, transaction_date ORDER BY "timestamp", transaction_id)
),
det AS (
    SELECT sender_account_id, transaction_date, CAST(n AS BIGINT) AS daily_count,
           CAST(s AS DECIMAL(20, 2)) AS daily_amount, "timestamp" AS detected_at
    FROM r WHERE n > 1 OR s > 10000.00
    QUALIFY row_number() OVER (PARTITION BY sender_account_id, transaction_date ORDER BY n) = 1
),
o AS (
    SELECT d.*, row_number() OVER (PARTITION BY d.sender_account_id
                                   ORDER BY d.detected_at, d.transaction_date) AS k
    FROM det d
),
seeded AS (
    SELECT o.*, CAST(NULL AS TIMESTAMP) AS seed FROM o 
),
walk(sender_account_id, k, last_alert, alerted) AS (
    SELECT sender_account_id, k,
           CASE WHEN seed IS NULL OR detected_at >= seed + INTERVAL 24 HOUR THEN detected_at ELSE seed END,
           seed IS NULL OR detected_at >= seed + INTERVAL 24 HOUR
    FROM seeded WHERE k = 1
    UNION ALL
    SELECT o.sender_account_id, o.k,
           CASE WHEN o.detected_at >= w.last_alert + INTERVAL 24 HOUR THEN o.detected_at ELSE w.last_alert END,
           o.detected_at >= w.last_alert + INTERVAL 24 HOUR
    FROM walk w JOIN o ON o.sender_account_id = w.sender_account_id AND o.k = w.k + 1
)
SELECT o.sender_account_id, o.transaction_date, o.daily_count, o.daily_amount, o.detected_at,
       '🚨 Fraud Alert 🚨' || chr(10) || 'Account: ' || sender_account_id || chr(10)
       || 'Date: ' || strftime(transaction_date, '%Y-%m-%d') || chr(10)
       || 'Daily Transactions: ' || CAST(daily_count AS VARCHAR) || chr(10)
       || 'Daily Amount: $' || format('{:,.2f}', CAST(daily_amount AS DOUBLE)) AS message
FROM o JOIN walk USING (sender_account_id, k) WHERE walk.alerted
