-- uses: transfer_wish_counts
WITH RECURSIVE arrows AS (SELECT source, target FROM transfer_wish_counts WHERE date = DATE '2021-08-01'),
reach(unit_id, reached) AS (
    SELECT unit_id, unit_id FROM (SELECT unnest([source, target]) AS unit_id FROM arrows)
    UNION
    SELECT unit_id, target FROM reach JOIN arrows ON source = reached
)
SELECT there.unit_id, min(there.reached) AS circle_id, count(*) AS circle_size
FROM reach there
JOIN reach back ON back.unit_id = there.reached AND back.reached = there.unit_id
GROUP BY ALL
