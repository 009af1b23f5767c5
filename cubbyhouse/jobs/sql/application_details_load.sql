-- uses: status_steps, ranked_wishes
WITH statuses AS (
    SELECT application_id, count(*) AS n, last(status ORDER BY status_date, seq) AS last_status
    FROM status_steps
    GROUP BY ALL
),
wishes AS (SELECT application_id, count(*) AS n, min(priority) AS best_priority FROM ranked_wishes GROUP BY ALL),
claims AS (SELECT application_id, count(DISTINCT privilege_id) AS n FROM application_privileges GROUP BY ALL)
SELECT application_id, coalesce(statuses.n, 0) AS status_cnt, coalesce(wishes.n, 0) AS wish_cnt,
       coalesce(claims.n, 0) AS privilege_cnt, last_status, best_priority
FROM statuses
FULL JOIN wishes USING (application_id)
FULL JOIN claims USING (application_id)
