-- uses: described_applications, status_steps
WITH waits AS (
    SELECT mo_id, priv_status, referred_on IS NOT NULL AS referred,
           (coalesce(referred_on, if(still_open, DATE '2021-08-01', last_step)) - create_date)::INT AS days
    FROM described_applications
    JOIN (
        SELECT application_id, min(status_date) FILTER (status = 'referred') AS referred_on,
               max(status_date) AS last_step, last(is_open ORDER BY status_date, seq) AS still_open
        FROM status_steps
        WHERE status_date <= DATE '2021-08-01'
        GROUP BY ALL
    ) USING (application_id)
    WHERE days >= 0
),
steps AS (
    SELECT at_day.*, count(*) AS at_risk, count(*) FILTER (w.referred AND w.days = at_day.days) AS referred
    FROM (SELECT DISTINCT mo_id, priv_status, days FROM waits WHERE referred) at_day
    JOIN waits w
        ON w.mo_id IS NOT DISTINCT FROM at_day.mo_id AND w.priv_status = at_day.priv_status AND w.days >= at_day.days
    GROUP BY ALL
)
SELECT mo_id AS moID, priv_status, days, at_risk, referred,
       1 - product(1 - referred / at_risk) OVER (PARTITION BY mo_id, priv_status ORDER BY days) AS chance
FROM steps
