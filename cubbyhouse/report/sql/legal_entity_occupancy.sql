-- uses: attendance_daily
SELECT *, child_days / nullif(place_days, 0) AS occupancy
FROM (
    SELECT legal_id, year(date - INTERVAL 3 MONTH) || '-' || year(date + INTERVAL 9 MONTH) AS fiscal_year,
           ['Q4', 'Q1', 'Q2', 'Q3'][quarter(date)] AS fiscal_quarter, count(DISTINCT unitID) AS unit_cnt,
           sum(cv_alldays)::BIGINT AS child_days, coalesce(sum(max_count_alldays), 0)::BIGINT AS place_days
    FROM attendance_daily
    LEFT JOIN kindergartens ON unit_id = unitID
    GROUP BY ALL
)
