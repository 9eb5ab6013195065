-- Versions that break a type-2 rule.
WITH keyed AS (SELECT * FROM contact_dim WHERE first_name IS NOT NULL AND last_name IS NOT NULL)
SELECT sk, 'flag_mismatch' AS problem FROM contact_dim
WHERE (is_current = 'Y') <> (valid_to = TIMESTAMP '9999-12-31 23:59:59')
UNION ALL
SELECT sk, 'empty_interval' FROM contact_dim WHERE valid_to <= valid_from
UNION ALL
SELECT k.sk, 'multiple_current' FROM keyed k
WHERE (SELECT count(*) FROM keyed x WHERE x.first_name = k.first_name AND x.last_name = k.last_name AND x.is_current = 'Y') > 1
UNION ALL
SELECT a.sk, 'overlap' FROM keyed a
WHERE a.valid_from < a.valid_to AND EXISTS (
    SELECT 1 FROM keyed b
    WHERE b.sk <> a.sk AND b.first_name = a.first_name AND b.last_name = a.last_name
      AND b.valid_from < b.valid_to AND b.valid_from < a.valid_to AND a.valid_from < b.valid_to)
