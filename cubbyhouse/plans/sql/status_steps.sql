-- The status log without copies.
SELECT DISTINCT application_id, seq, status_date, status, unit_id,
       coalesce(status IN ('registered', 'queued', 'referred'), false) AS is_open
FROM application_statuses
