-- uses: report_days, status_intervals, described_applications
SELECT d.*, a.*, s.status
FROM status_intervals s
JOIN report_days d ON valid_from <= date AND date < coalesce(valid_to, DATE 'infinity')
JOIN described_applications a USING (application_id)
WHERE is_open
