-- uses: placement_intervals, placement_group_as_of
SELECT year(valid_from - INTERVAL 8 MONTH) || '-' || year(valid_from + INTERVAL 4 MONTH) AS school_year,
       from_unit_id, unit_id AS to_unit_id, count(*) AS transfer_cnt, count(DISTINCT child_id) AS child_cnt,
       count(*) FILTER (left_on = valid_from) AS seamless_cnt
FROM (
    SELECT child_id, valid_from, unit_id, lag(unit_id) OVER stays AS from_unit_id, lag(valid_to) OVER stays AS left_on
    FROM placement_intervals
    JOIN placement_group_as_of USING (placement_id)
    WHERE valid_from <= DATE '2021-08-01'
    WINDOW stays AS (PARTITION BY child_id ORDER BY valid_from)
)
WHERE from_unit_id <> unit_id
GROUP BY ALL
