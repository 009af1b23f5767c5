-- uses: report_days, waiting_days
WITH days AS (SELECT date FROM report_days WHERE is_month_start),
known_open AS (
    SELECT date, application_id
    FROM days
    JOIN application_statuses ON status_date <= date AND recorded_at::DATE <= date
    QUALIFY row_number() OVER (PARTITION BY date, application_id ORDER BY status_date DESC, seq DESC) = 1
        AND status IN ('registered', 'queued', 'referred')
),
known_choices AS (
    SELECT date, application_id, unit_id
    FROM days
    JOIN application_wishes ON recorded_at::DATE <= date AND unit_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY date, application_id ORDER BY priority NULLS LAST, unit_id) = 1
),
known_placements AS (
    SELECT *
    FROM days
    JOIN placements ON extracted_on <= date
    QUALIFY row_number() OVER (PARTITION BY date, placement_id ORDER BY updated_at DESC, extracted_on DESC) = 1
),
known_placed AS (
    SELECT date, child_id
    FROM known_placements
    WHERE start_date <= date
    QUALIFY row_number() OVER (PARTITION BY date, child_id ORDER BY start_date DESC, placement_id DESC) = 1
        AND coalesce(end_date > date, true)
),
known_waiting AS (
    SELECT date, unit_id
    FROM known_open
    JOIN applications USING (application_id)
    LEFT JOIN known_choices USING (date, application_id)
    ANTI JOIN known_placed USING (date, child_id)
    WHERE created_at::DATE <= date
    QUALIFY row_number() OVER (PARTITION BY date, child_id ORDER BY created_at, application_id) = 1
)
SELECT date, unit_id, count(*) FILTER (reported) AS reported_cnt, count(*) FILTER (NOT reported) AS final_cnt,
       final_cnt - reported_cnt AS revision
FROM (
    SELECT date, unit_id, true AS reported FROM known_waiting
    UNION ALL
    SELECT date, unit_id, false FROM waiting_days WHERE is_month_start
)
GROUP BY date, unit_id
