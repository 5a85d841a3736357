"""DuckDB reference queries for the final results of the expiry monitors."""

TASK_EXPIRY = """
WITH deliveries AS (
    SELECT sender, task_id, to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start,
        epoch_us(received_at) - epoch_us(sent_at) AS delay, delay > ttl_seconds::BIGINT * 1000000 AS is_expired
    FROM broker_tasks
)
SELECT sender, hour_start, count(*) AS deliveries, count(*) FILTER (is_expired) AS expired,
    count(DISTINCT task_id) AS tasks, tasks - count(DISTINCT task_id) FILTER (NOT is_expired) AS lost_tasks,
    max(delay) AS max_delay_us
FROM deliveries GROUP BY sender, hour_start"""

LOST_TASKS = """
SELECT task_id, sent_at, sender, delivery_id, received_at FROM broker_tasks
QUALIFY row_number() OVER (PARTITION BY task_id, sent_at ORDER BY received_at, delivery_id) = 1
    AND epoch_us(received_at) - epoch_us(sent_at) > ttl_seconds::BIGINT * 1000000"""
