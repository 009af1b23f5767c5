-- uses: group_days, attending_days, waiting_days
SELECT DATE '2021-09-01' AS intake_date, mo_id AS moID, coalesce(sum(max_count), 0)::BIGINT AS places,
       count(*) FILTER (attends AND coalesce(birthdate > DATE '2015-03-01', true)) AS staying,
       count(*) FILTER (attends AND birthdate <= DATE '2015-03-01') AS leaving,
       count(*) FILTER (
           NOT attends AND coalesce(birthdate > DATE '2015-03-01', true)
           AND coalesce(pref_date <= DATE '2021-09-01', true)
       ) AS due,
       count(*) FILTER (unsized AND attends IS NULL) AS unsized_groups,
       count(*) FILTER (unsized AND attends AND coalesce(birthdate > DATE '2015-03-01', true)) AS staying_unsized,
       greatest(staying - staying_unsized + due - places, 0) AS shortfall
FROM (
    SELECT date, unit_id, max_count, max_count IS NULL AS unsized FROM group_days
    UNION ALL BY NAME
    SELECT date, g.unit_id, child_id, true AS attends, g.max_count IS NULL AS unsized
    FROM attending_days JOIN group_days g USING (date, group_id)
    UNION ALL BY NAME
    SELECT date, unit_id, child_id, false AS attends, pref_date FROM waiting_days
)
LEFT JOIN kindergartens USING (unit_id)
LEFT JOIN children USING (child_id)
WHERE date = DATE '2021-08-01'
GROUP BY mo_id
