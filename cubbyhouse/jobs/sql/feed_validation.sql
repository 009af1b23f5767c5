SELECT *
FROM (
    SELECT 'placements', 'repeat', count(*), count(*) - count(DISTINCT feed)
    FROM placements feed
    UNION ALL
    SELECT 'group_history', 'repeat', count(*), count(*) - count(DISTINCT feed)
    FROM group_history feed
    UNION ALL
    SELECT 'movements', 'repeat', count(*), count(*) - count(DISTINCT feed)
    FROM movements feed
    UNION ALL
    SELECT 'application_statuses', 'repeat', count(*), count(*) - count(DISTINCT feed)
    FROM application_statuses feed
    UNION ALL
    SELECT 'application_wishes', 'repeat', count(*), count(*) - count(DISTINCT feed)
    FROM application_wishes feed
    UNION ALL
    SELECT 'application_privileges', 'repeat', count(*), count(*) - count(DISTINCT feed)
    FROM application_privileges feed
    UNION ALL
    SELECT 'application_statuses', 'no_application', count(*), count(*) - count(known.application_id)
    FROM application_statuses LEFT JOIN applications known USING (application_id)
    UNION ALL
    SELECT 'application_wishes', 'no_application', count(*), count(*) - count(known.application_id)
    FROM application_wishes LEFT JOIN applications known USING (application_id)
    UNION ALL
    SELECT 'application_privileges', 'no_application', count(*), count(*) - count(known.application_id)
    FROM application_privileges LEFT JOIN applications known USING (application_id)
    UNION ALL
    SELECT 'applications', 'no_child', count(*), count(*) - count(known.child_id)
    FROM applications LEFT JOIN children known USING (child_id)
    UNION ALL
    SELECT 'placements', 'no_child', count(*), count(*) - count(known.child_id)
    FROM placements LEFT JOIN children known USING (child_id)
    UNION ALL
    SELECT 'movements', 'no_child', count(*), count(*) - count(known.child_id)
    FROM movements LEFT JOIN children known USING (child_id)
    UNION ALL
    SELECT 'application_wishes', 'no_unit', count(*), count(*) - count(known.unit_id)
    FROM application_wishes LEFT JOIN kindergartens known USING (unit_id)
    UNION ALL
    SELECT 'group_history', 'no_unit', count(*), count(*) - count(known.unit_id)
    FROM group_history LEFT JOIN kindergartens known USING (unit_id)
    UNION ALL
    SELECT 'placements', 'no_group', count(*), count(*) - count(known.group_id)
    FROM placements LEFT JOIN (SELECT DISTINCT group_id FROM group_history) known USING (group_id)
    UNION ALL
    SELECT 'placements', 'bad_dates', count(*), count(*) FILTER (start_date IS NULL OR start_date > end_date)
    FROM placements
    UNION ALL
    SELECT 'group_history', 'bad_dates', count(*), count(*) FILTER (valid_from IS NULL OR valid_from > valid_to)
    FROM group_history
    UNION ALL
    SELECT 'movements', 'bad_dates', count(*), count(*) FILTER (request_date IS NULL OR request_date > close_date)
    FROM movements
    UNION ALL
    SELECT 'applications', 'bad_birthdate', count(*),
           count(known.child_id) FILTER (birthdate IS NULL OR birthdate > created_at::DATE)
    FROM applications LEFT JOIN children known USING (child_id)
) AS checks(feed, rule, checked_rows, bad_rows)
