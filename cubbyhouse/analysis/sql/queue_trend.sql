-- uses: report_days, waiting_days
WITH series AS (
    SELECT date, mo_id, count(child_id) AS waiting
    FROM (SELECT date, mo_id FROM report_days, municipalities)
    LEFT JOIN waiting_days USING (date, mo_id)
    GROUP BY ALL
)
SELECT s.date, s.mo_id AS moID, s.waiting, earlier.waiting AS waiting_year_ago,
       s.waiting - pinned.waiting AS change_vs_pinned,
       avg(s.waiting) OVER (PARTITION BY s.mo_id ORDER BY s.date ROWS 27 PRECEDING) AS mean_28d
FROM series s
LEFT JOIN series earlier ON earlier.mo_id = s.mo_id AND earlier.date = (s.date - INTERVAL 1 YEAR)::DATE
JOIN series pinned ON pinned.mo_id = s.mo_id AND pinned.date = DATE '2020-07-01'
