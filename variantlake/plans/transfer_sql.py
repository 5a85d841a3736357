"""DuckDB SQL equivalent of the `sender_check` job."""

SENDER_CHECK = """
WITH messages AS (
    SELECT sender, received_at, true AS is_task FROM broker_tasks
    UNION ALL
    SELECT sender, received_at, false FROM socket_transfers
),
traffic AS (
    SELECT sender, string_split(sender, '.') AS pieces, count(*) FILTER (is_task) AS task_count,
        count(*) FILTER (NOT is_task) AS transfer_count, max(received_at) AS last_received_at
    FROM messages GROUP BY sender
)
SELECT sender,
    len(pieces) >= 3 AND pieces[1] <> '' AND pieces[2] <> '' AND pieces[3:] <> [''] AS valid,
    array_to_string(pieces[1:2], '.') AS sender_proxy,
    (SELECT min(partner_id) FROM partner_sites WHERE app_id = sender) AS partner_id,
    task_count, transfer_count, last_received_at
FROM traffic"""
