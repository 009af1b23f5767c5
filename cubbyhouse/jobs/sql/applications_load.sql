-- uses: described_applications
SELECT application_id, child_id, created_at, create_date, pref_date, source_id, birthdate, sex,
       months_at_filing AS age_months, months_at_filing // 12 AS age_years
FROM described_applications
