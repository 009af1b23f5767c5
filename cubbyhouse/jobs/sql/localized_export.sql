-- uses: current_placements
SELECT placement_id,
       strftime(start_date, '%Y-%m-%d') AS start_text,
       ['Пн', 'Вт', 'Ср', 'Чт', 'Пт', 'Сб', 'Вс'][isodow(start_date)] AS weekday,
       regexp_replace(strftime(updated_at, '%d.%m.%Y %-H:%M:%S.%g'), '\.000$', '') AS updated_text,
       strftime(updated_at, '%-H:%M:%S') AS time_text,
       replace(format('{:,}', end_date - start_date), ',', ' ') AS days_text,
       if(kopecks < 0, '-', '') || replace(format('{:,}', abs(kopecks) // 100), ',', ' ')
           || format(',{:02d}р.', abs(kopecks) % 100) AS fee_text
FROM (SELECT *, (end_date - start_date) * 8735 AS kopecks FROM current_placements)
