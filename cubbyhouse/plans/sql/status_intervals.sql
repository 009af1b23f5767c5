-- uses: status_steps
SELECT application_id, seq, status, status_date AS valid_from,
       lead(status_date) OVER (PARTITION BY application_id ORDER BY status_date, seq) AS valid_to, is_open
FROM status_steps
QUALIFY valid_to IS DISTINCT FROM valid_from
