SELECT table_name, entry_id AS id, name AS label, NULL::BIGINT AS legal_id
FROM dictionary_entries
JOIN (
    VALUES ('Child_groups1', 'age_category'), ('Child_age1', 'age_category'), ('Children_priv_dict', 'privilege')
) AS roles(table_name, kind) USING (kind)
UNION ALL
SELECT 'Entity_unit', unit_id, NULL, legal_id FROM kindergartens
UNION ALL
SELECT 'types', pos, label, NULL FROM (VALUES (' ', 1), ('  ', 3), ('    ', 4), ('   ', 2)) AS blanks(label, pos)
