-- uses: group_occupancy
SELECT k.unit_id AS unitID, mo_id AS moID, unit_name AS unitName, unit_status AS unitStatus, is_private AS private,
       okrug AS Okrug, coalesce(sum(g_child_visiting), 0)::BIGINT AS pupil_count,
       coalesce(sum(max_count), 0)::BIGINT AS place_count
FROM kindergartens k
LEFT JOIN group_occupancy g ON g.unitID = k.unit_id AND g.date = DATE '2021-08-01'
GROUP BY ALL
