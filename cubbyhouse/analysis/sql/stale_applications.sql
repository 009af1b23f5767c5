-- uses: open_application_days, attending_days, child_ages, status_steps
WITH open_today AS (
    SELECT a.application_id, child_id, a.unit_id, a.status, date, max(status_date) AS status_since
    FROM open_application_days a
    JOIN status_steps s ON s.application_id = a.application_id AND status_date <= date
    WHERE date = DATE '2021-08-01'
    GROUP BY ALL
)
SELECT application_id, child_id, o.unit_id, status, status_since,
       CASE
           WHEN o.unit_id = attended.unit_id THEN 'has_first_choice'
           WHEN age >= 8 THEN 'too_old'
           WHEN status = 'referred' AND date - status_since > 60 THEN 'unanswered_referral'
       END AS reason
FROM open_today o
LEFT JOIN attending_days attended USING (date, child_id)
LEFT JOIN child_ages USING (date, child_id)
WHERE reason IS NOT NULL
