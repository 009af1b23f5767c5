WITH RECURSIVE named AS (
    SELECT child_id, birthdate, trim(regexp_replace(lower(full_name), '[\t-\r\x85\pZ]+', ' ', 'g')) AS name
    FROM children
),
matches AS (
    SELECT a.child_id, b.child_id AS other
    FROM named a JOIN named b USING (birthdate)
    WHERE a.name != '' AND b.name != '' AND list_bool_or([
        (a.name[:i - 1] || a.name[i + 1:]) IN (b.name, b.name[:i - 1] || b.name[i + 1:])
        OR a.name = b.name[:i - 1] || b.name[i + 1:]
        FOR i IN range(1, length(a.name) + 2)])
),
reached AS (
    SELECT child_id, other FROM matches
    UNION
    SELECT r.child_id, m.other FROM reached r JOIN matches m ON r.other = m.child_id
)
SELECT child_id, min(other) AS first_child_id, birthdate
FROM reached JOIN children USING (child_id)
GROUP BY child_id, birthdate
HAVING min(other) < child_id
