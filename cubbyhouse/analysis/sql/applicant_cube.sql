-- uses: described_applications, age_bands
SELECT grouping(school_year, moID, age_band)::INT AS rolled_up, school_year, moID, age_band,
       count(*) AS application_cnt, count(DISTINCT child_id) AS child_cnt
FROM (
    SELECT child_id, mo_id AS moID, age_band,
           year(create_date - INTERVAL 8 MONTH) || '-' || year(create_date + INTERVAL 4 MONTH) AS school_year
    FROM described_applications
    LEFT JOIN age_bands ON age_months = months_at_filing
)
GROUP BY CUBE (school_year, moID, age_band)
HAVING count(*) > 0
