-- uses: attendance_month_start
SELECT date, year(date - INTERVAL 8 MONTH) || '-' || year(date + INTERVAL 4 MONTH) AS school_year,
       k.mo_id AS moID, m.name AS MO_name, sum(cv_fdm)::BIGINT AS attending, sum(free_place_fdm)::BIGINT AS free_places
FROM attendance_month_start a
LEFT JOIN kindergartens k ON k.unit_id = a.unitID
LEFT JOIN municipalities m ON m.mo_id = k.mo_id
GROUP BY ALL
