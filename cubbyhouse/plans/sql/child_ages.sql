-- uses: report_days, age_bands
SELECT date, child_id, age_months, age_months // 12 AS age, age_band
FROM (
    SELECT *, (datediff('month', birthdate, date) - (day(date) < day(birthdate))::INT)::INT AS age_months
    FROM children
    JOIN report_days ON birthdate <= date
)
LEFT JOIN age_bands USING (age_months)
