-- uses: status_steps
WITH steps AS (
    SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY status_date, seq) AS step,
           count(*) OVER (PARTITION BY application_id) AS steps
    FROM status_steps
    WHERE status_date <= DATE '2021-08-01'
),
queued AS (SELECT * FROM steps WHERE status = 'queued'),
referred AS (
    SELECT s.* FROM steps s JOIN queued q USING (application_id) WHERE s.status = 'referred' AND s.step > q.step
),
enrolled AS (
    SELECT s.* FROM steps s JOIN referred r USING (application_id) WHERE s.status = 'enrolled' AND s.step > r.step
)
SELECT date_trunc('month', created_at)::DATE AS filing_month, source_id, count(*) AS filed,
       count(*) FILTER (application_id IN (SELECT application_id FROM queued)) AS queued,
       count(*) FILTER (application_id IN (SELECT application_id FROM referred)) AS referred,
       count(*) FILTER (application_id IN (SELECT application_id FROM enrolled)) AS enrolled,
       count(*) FILTER (application_id IN (SELECT application_id FROM steps WHERE step = steps AND is_open))
           AS still_open
FROM applications
GROUP BY filing_month, source_id
