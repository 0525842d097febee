WITH cdc_current AS (
    SELECT order_id, customer_id, status AS current_status, total_amount,
           CAST(event_timestamp AS TIMESTAMP) AS last_modified_at, op AS last_operation
    FROM order_change_log
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts_ms DESC, event_id DESC) = 1
)
SELECT * FROM cdc_current
