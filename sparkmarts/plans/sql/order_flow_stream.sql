SELECT date_trunc('hour', make_timestamp(ts_ms * 1000)) AS hour_start, count(*) AS events,
       count(*) FILTER (op = 'c') AS created,
       count(*) FILTER (op = 'u' AND status = 'completed') AS completed,
       count(*) FILTER (op = 'u' AND status = 'cancelled') AS cancelled,
       count(*) FILTER (op = 'u' AND status = 'returned') AS returned,
       count(*) FILTER (op = 'd') AS deleted,
       coalesce(sum(total_amount::DECIMAL(10, 2)) FILTER (op = 'u' AND status = 'completed'), 0)::DECIMAL(38, 2) AS completed_amount
FROM (SELECT DISTINCT ON (event_id) * FROM order_change_log)
GROUP BY hour_start
