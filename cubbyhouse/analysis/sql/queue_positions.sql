-- uses: waiting_days, ranked_wishes, child_ages
SELECT date, wish.unit_id, child_id, age_band,
       row_number() OVER (queue ORDER BY priv_status DESC, created_at, application_id) AS queue_position,
       count(*) OVER queue AS queue_length
FROM waiting_days
JOIN ranked_wishes wish USING (application_id)
LEFT JOIN child_ages USING (date, child_id)
WHERE is_recent AND is_month_start
WINDOW queue AS (PARTITION BY date, wish.unit_id, age_band)
