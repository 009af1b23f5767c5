-- uses: status_steps, described_applications, waiting_days
SELECT s.application_id, s.seq, s.status_date AS referral_date, s.unit_id,
       count(*) FILTER (
           w.child_id <> a.child_id
           AND (-w.priv_status, w.created_at, w.application_id) < (-a.priv_status, a.created_at, a.application_id)
       ) AS overtaken
FROM status_steps s
JOIN described_applications a USING (application_id)
LEFT JOIN waiting_days w ON w.date = s.status_date AND w.unit_id = s.unit_id AND w.status = 'queued'
WHERE s.status = 'referred' AND s.unit_id IS NOT NULL
    AND s.status_date BETWEEN DATE '2015-01-01' AND DATE '2021-08-01'
GROUP BY ALL
