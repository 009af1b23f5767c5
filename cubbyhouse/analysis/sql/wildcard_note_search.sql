SELECT application_id,
       CASE
           WHEN starts_with(lower(note), 'прошу') THEN 1
           WHEN contains(lower(note), 'переезд') THEN 2
           WHEN contains(note, '100%') THEN 3
           WHEN regexp_matches(lower(note), '(?s)гр_.\z') THEN 4
           WHEN note IS NOT NULL THEN 0
       END AS pattern_no
FROM applications
