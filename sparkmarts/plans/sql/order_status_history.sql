WITH events AS (
  SELECT order_id, ts_ms, status, op
  FROM order_change_log
  QUALIFY row_number() OVER (PARTITION BY order_id, ts_ms ORDER BY event_id DESC) = 1
), compared AS (
  SELECT *, lag(op) OVER per_order AS op_before, lag(status) OVER per_order AS status_before
  FROM events
  WINDOW per_order AS (PARTITION BY order_id ORDER BY ts_ms)
), changes AS (
  SELECT *, lead(ts_ms) OVER (PARTITION BY order_id ORDER BY ts_ms) AS until_ms
  FROM compared
  WHERE op = 'd' OR op_before IS NULL OR op_before = 'd' OR status IS DISTINCT FROM status_before
)
SELECT order_id, status, make_timestamp(ts_ms * 1000) AS valid_from, make_timestamp(until_ms * 1000) AS valid_to
FROM changes
WHERE op <> 'd'
