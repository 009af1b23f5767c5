SELECT application_id, child_id, dense_rank() OVER (ORDER BY first_seen) AS child_no
FROM (
    SELECT *, min(position) OVER (PARTITION BY child_id) AS first_seen
    FROM (SELECT *, row_number() OVER (ORDER BY created_at, application_id) AS position FROM applications)
)
