-- uses: attendance_by_age, calendar_dim
SELECT unitID, age_a, MMYYYY, CAST(sum(child_visitng_a) AS BIGINT) AS child_days
FROM attendance_by_age JOIN calendar_dim USING (date)
WHERE school_year = '2020-2021'
GROUP BY ALL
