-- uses: group_occupancy
SELECT group_id, min(date) AS first_day, max(date) AS last_day, arg_min(unitID, date) AS unitID,
       count(*)::INT AS day_cnt, max(-free_places) AS peak_excess, sum(-free_places)::BIGINT AS excess_child_days
FROM (
    SELECT *, date - row_number() OVER (PARTITION BY group_id ORDER BY date)::INT AS run
    FROM group_occupancy
    WHERE free_places < 0
)
GROUP BY group_id, run
