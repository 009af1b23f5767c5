-- uses: privilege_by_municipality, waiting_days
WITH claims AS (
    SELECT date, unitID AS moID, privilege_id, sum(child_priv)::BIGINT AS child_cnt
    FROM privilege_by_municipality
    GROUP BY ALL
),
queues AS (SELECT date, mo_id, count(*) AS waiting FROM waiting_days WHERE is_recent AND is_month_start GROUP BY ALL)
SELECT c.date, moID, m.name AS MO_name, privilege_id, p.name AS priv_name, child_cnt, child_cnt / waiting AS queue_share
FROM claims c
JOIN queues q ON q.date = c.date AND q.mo_id IS NOT DISTINCT FROM moID
LEFT JOIN municipalities m ON m.mo_id = moID
LEFT JOIN dictionary_entries p ON p.entry_id = privilege_id AND p.kind = 'privilege'
