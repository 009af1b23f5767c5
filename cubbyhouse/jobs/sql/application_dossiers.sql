-- uses: status_steps, first_choice, application_details_load
WITH last_steps AS (
    SELECT * FROM status_steps
    QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY status_date DESC, seq DESC) = 1
)
SELECT application_id, child_id, CAST(created_at AS DATE) AS create_date, s.status, s.status_date,
       coalesce(s.is_open, false) AS is_open, c.unit_id AS first_unit_id, coalesce(status_cnt, 0) AS status_cnt,
       coalesce(wish_cnt, 0) AS wish_cnt, coalesce(privilege_cnt, 0) AS privilege_cnt
FROM applications
LEFT JOIN last_steps s USING (application_id)
LEFT JOIN first_choice c USING (application_id)
LEFT JOIN application_details_load USING (application_id)
