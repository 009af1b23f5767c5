-- uses: status_steps, placement_intervals, placement_group_as_of
SELECT child_id, unit_id, count(status_date) AS enrolment_cnt, count(valid_from) AS placement_cnt,
       min(status_date) AS enrolled_on, min(valid_from) AS placed_on, (placed_on - enrolled_on)::INT AS lag_days,
       CASE
           WHEN unit_id IS NULL THEN 'no_unit'
           WHEN enrolment_cnt = 0 THEN 'no_enrolment'
           WHEN placement_cnt = 0 THEN 'no_placement'
           ELSE 'matched'
       END AS finding
FROM (
    SELECT child_id, unit_id, status_date
    FROM status_steps JOIN applications USING (application_id)
    WHERE status = 'enrolled'
    UNION ALL BY NAME
    SELECT child_id, unit_id, valid_from FROM placement_intervals JOIN placement_group_as_of USING (placement_id)
)
GROUP BY child_id, unit_id
