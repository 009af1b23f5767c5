-- uses: report_days
SELECT *
FROM report_days
JOIN group_history ON valid_from <= date
QUALIFY row_number() OVER (PARTITION BY date, group_id ORDER BY valid_from DESC, version_id DESC) = 1
    AND coalesce(valid_to > date, true)
