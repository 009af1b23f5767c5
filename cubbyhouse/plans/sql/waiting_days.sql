-- uses: open_application_days, attending_days
SELECT *
FROM open_application_days
ANTI JOIN attending_days USING (date, child_id)
QUALIFY row_number() OVER (PARTITION BY date, child_id ORDER BY created_at, application_id) = 1
