WITH reports AS (FROM {{status_reports}}),
contents AS (
    SELECT poll_id, list_sort(list((node.fullkey, node.type, node.atom::VARCHAR))) AS nodes
    FROM reports, json_tree(body) node
    GROUP BY poll_id
),
compared AS (
    SELECT *, lag(poll_id) OVER polls AS previous_poll_id,
        nodes IS DISTINCT FROM lag(nodes) OVER polls AS changed
    FROM reports JOIN contents USING (poll_id)
    WINDOW polls AS (PARTITION BY site_id ORDER BY polled_at, poll_id)
)
SELECT poll_id, site_id, polled_at,
    row_number() OVER (PARTITION BY site_id ORDER BY polled_at, poll_id) AS change_no,
    previous_poll_id, body
FROM compared
WHERE changed
