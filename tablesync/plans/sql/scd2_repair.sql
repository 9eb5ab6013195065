-- The contact history after dropping doubled current versions and cutting overlong end times.
WITH keyed AS (SELECT * FROM contact_dim WHERE first_name IS NOT NULL AND last_name IS NOT NULL),
ambiguous AS (
    SELECT DISTINCT a.first_name, a.last_name FROM keyed a JOIN keyed b
    ON a.first_name = b.first_name AND a.last_name = b.last_name AND a.sk < b.sk
    WHERE a.valid_from = b.valid_from
       OR (a.is_current = 'Y' AND b.is_current = 'Y' AND a.email IS DISTINCT FROM b.email)
),
sound AS (SELECT * FROM keyed k WHERE NOT EXISTS (
    SELECT 1 FROM ambiguous a WHERE a.first_name = k.first_name AND a.last_name = k.last_name)),
kept AS (SELECT * FROM sound k WHERE NOT (is_current = 'Y' AND EXISTS (
    SELECT 1 FROM sound e WHERE e.first_name = k.first_name AND e.last_name = k.last_name
    AND e.is_current = 'Y' AND e.valid_from < k.valid_from))),
mended AS (
    SELECT k.sk, min(n.valid_from) AS next FROM kept k JOIN kept n
    ON n.first_name = k.first_name AND n.last_name = k.last_name AND n.valid_from > k.valid_from
    WHERE k.is_current <> 'Y' GROUP BY k.sk
)
SELECT d.sk, first_name, last_name, email, status, valid_from,
       least(valid_to, coalesce(m.next, valid_to)) AS valid_to, is_current
FROM contact_dim d LEFT JOIN mended m ON m.sk = d.sk
WHERE d.sk IN (SELECT sk FROM kept) OR d.sk NOT IN (SELECT sk FROM sound)
