-- uses: unit_change_list, ranked_wishes
SELECT date, listed.unit_id AS source, wish.unit_id AS target, count(*) AS children
FROM unit_change_list listed
JOIN ranked_wishes wish USING (application_id)
WHERE day(date) = 1 AND listed.unit_id <> wish.unit_id
GROUP BY ALL
