-- The band of every age in months that two four-digit years can give.
SELECT months::INT AS age_months, min(entry_id) AS age_band
FROM range(120000) AS ages(months)
JOIN dictionary_entries ON kind = 'age_category' AND from_month <= months AND coalesce(months < to_month, true)
GROUP BY ALL
