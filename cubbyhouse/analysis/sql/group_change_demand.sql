-- uses: group_change_list, group_occupancy
SELECT date, group_id, asking_in, asking_out, free_places,
       CASE WHEN free_places IS NOT NULL THEN least(asking_in, greatest(free_places, 0)) END AS grantable
FROM (
    SELECT date, group_id, count(*) FILTER (joins) AS asking_in, count(*) FILTER (NOT joins) AS asking_out
    FROM (
        SELECT date, to_group_id AS group_id, true AS joins FROM group_change_list
        UNION ALL
        SELECT date, group_id, false FROM group_change_list
    )
    GROUP BY ALL
)
JOIN group_occupancy USING (date, group_id)
WHERE date >= DATE '2019-12-31'
