-- uses: status_steps, ranked_wishes
SELECT application_id, seq, status_date AS referral_date, unit_id, wish_rank, outcome,
       (answered - status_date)::INT AS answer_days,
       CASE WHEN answered IS NOT NULL THEN coalesce(outcome = 'enrolled', false) END AS accepted
FROM (
    SELECT *, lead(status) OVER log AS outcome, lead(status_date) OVER log AS answered
    FROM status_steps
    WINDOW log AS (PARTITION BY application_id ORDER BY status_date, seq)
)
LEFT JOIN ranked_wishes USING (application_id, unit_id)
WHERE status = 'referred'
