-- Contacts that load 5 and the three targets do not hold equally often.
WITH held AS (
    SELECT 'source' AS t, first_name, last_name, email
    FROM (SELECT DISTINCT sk, first_name, last_name, email FROM contact_snapshot WHERE load_no = 5)
    UNION ALL SELECT 'target', first_name, last_name, email FROM contact_target WHERE status IS DISTINCT FROM 'D'
    UNION ALL SELECT 'mirror', first_name, last_name, email FROM contact_mirror WHERE status IS DISTINCT FROM 'D'
    UNION ALL SELECT 'history', first_name, last_name, email FROM contact_dim WHERE is_current = 'Y'
)
SELECT first_name, last_name, email,
       count(*) FILTER (t = 'source') AS n_source, count(*) FILTER (t = 'target') AS n_target,
       count(*) FILTER (t = 'mirror') AS n_mirror, count(*) FILTER (t = 'history') AS n_history
FROM held GROUP BY ALL
HAVING NOT (n_source = n_target AND n_target = n_mirror AND n_mirror = n_history)
