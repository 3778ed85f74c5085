WITH raw AS (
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
)
SELECT sender_account_id, transaction_date, CAST(count(*) AS BIGINT) AS daily_transaction_count,
       CAST(sum(amount) AS DECIMAL(20, 2)) AS daily_transaction_amount,
       count(*) > 1 OR sum(amount) > 10000.00 AS is_fraud
FROM v GROUP BY ALL
