-- uses: attending_days, waiting_days, child_ages
SELECT date, mo_id AS moID, age_band,
       count(*) FILTER (need = 'met') AS attending,
       count(*) FILTER (need = 'now') AS waiting_now,
       count(*) FILTER (need = 'later') AS waiting_later,
       attending / nullif(attending + waiting_now, 0) AS availability
FROM (
    SELECT date, child_id, unit_id, 'met' AS need FROM attending_days WHERE is_month_start
    UNION ALL
    SELECT date, child_id, unit_id, if(pref_date > date, 'later', 'now') FROM waiting_days WHERE is_month_start
)
LEFT JOIN kindergartens USING (unit_id)
LEFT JOIN child_ages USING (date, child_id)
GROUP BY date, mo_id, age_band
