-- uses: attending_days, child_ages
WITH categories AS (SELECT * FROM dictionary_entries WHERE kind = 'age_category')
SELECT date, age_cat_id AS group_cat_id, of_group.name AS group_cat_name, age_band AS child_cat_id,
       of_child.name AS child_cat_name, count(*) AS child_cnt
FROM attending_days
LEFT JOIN child_ages USING (date, child_id)
LEFT JOIN categories of_group ON of_group.entry_id = age_cat_id
LEFT JOIN categories of_child ON of_child.entry_id = age_band
WHERE is_month_start
GROUP BY ALL
