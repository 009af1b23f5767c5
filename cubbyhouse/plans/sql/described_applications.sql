-- uses: first_choice
SELECT a.* EXCLUDE (note), created_at::DATE AS create_date, f.unit_id, k.mo_id, c.birthdate, c.sex,
       (a.application_id IN (SELECT application_id FROM application_privileges))::INT AS priv_status,
       CASE WHEN birthdate <= create_date
            THEN datediff('month', birthdate, create_date) - (day(create_date) < day(birthdate))::INT
       END::INT AS months_at_filing
FROM applications a
JOIN first_choice f USING (application_id)
LEFT JOIN kindergartens k USING (unit_id)
LEFT JOIN children c USING (child_id)
