-- uses: described_applications
SELECT a.*, first_referral, (first_referral - create_date)::INT AS wait_days
FROM described_applications a
LEFT JOIN (
    SELECT application_id, min(status_date) AS first_referral
    FROM application_statuses
    WHERE status = 'referred'
    GROUP BY ALL
) USING (application_id)
