-- uses: ranked_wishes
SELECT a.application_id, best.unit_id, best.priority, count(tied.unit_id) AS tied_units
FROM applications a
LEFT JOIN ranked_wishes best ON best.application_id = a.application_id AND best.wish_rank = 1
LEFT JOIN ranked_wishes tied
    ON tied.application_id = a.application_id AND tied.priority IS NOT DISTINCT FROM best.priority
GROUP BY ALL
