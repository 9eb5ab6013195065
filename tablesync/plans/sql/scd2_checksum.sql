-- Type-2 load by row hashes: equal to the null-safe type-2 load barring collisions.
WITH k AS (SELECT max(load_no) AS n FROM contact_snapshot),
t AS (SELECT as_of FROM load_runs WHERE load_no = (SELECT n FROM k) AND outcome = 'succeeded'),
s AS (SELECT DISTINCT sk, first_name, last_name, email FROM contact_snapshot WHERE load_no = (SELECT n FROM k)),
cur AS (SELECT * FROM contact_dim WHERE is_current = 'Y'),
amb AS (
    SELECT first_name, last_name FROM s
    WHERE first_name IS NOT NULL AND last_name IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
    UNION
    SELECT first_name, last_name FROM cur
    WHERE first_name IS NOT NULL AND last_name IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
),
su AS (
    SELECT * FROM s
    WHERE NOT EXISTS (SELECT 1 FROM amb a WHERE a.first_name = s.first_name AND a.last_name = s.last_name)
),
cu AS (
    SELECT * FROM cur
    WHERE NOT EXISTS (SELECT 1 FROM amb a WHERE a.first_name = cur.first_name AND a.last_name = cur.last_name)
),
pairs AS (
    SELECT cu.sk AS tgt_sk, su.sk AS src_sk, su.first_name, su.last_name, su.email,
           (cu.email IS DISTINCT FROM su.email) AS chg
    FROM su JOIN cu ON su.first_name = cu.first_name AND su.last_name = cu.last_name
),
closing AS (
    SELECT tgt_sk AS sk, 'U' AS status FROM pairs WHERE chg
    UNION ALL
    SELECT sk, 'D' FROM cu
    WHERE NOT EXISTS (SELECT 1 FROM su WHERE su.first_name = cu.first_name AND su.last_name = cu.last_name)
),
opening AS (
    SELECT 0 AS kind, * FROM su
    WHERE NOT EXISTS (SELECT 1 FROM cu WHERE su.first_name = cu.first_name AND su.last_name = cu.last_name)
    UNION ALL
    SELECT 1, src_sk, first_name, last_name, email FROM pairs WHERE chg
),
hw AS (SELECT coalesce(max(sk), 0) AS top FROM contact_dim)
SELECT d.sk, d.first_name, d.last_name, d.email,
       coalesce(c.status, d.status) AS status,
       d.valid_from,
       CASE WHEN c.sk IS NULL THEN d.valid_to ELSE (SELECT as_of FROM t) END AS valid_to,
       CASE WHEN c.sk IS NULL THEN d.is_current ELSE 'N' END AS is_current
FROM contact_dim d LEFT JOIN closing c ON c.sk = d.sk
UNION ALL
SELECT hw.top + row_number() OVER (
           ORDER BY o.kind, o.sk, o.first_name NULLS FIRST, o.last_name NULLS FIRST, o.email NULLS FIRST),
       o.first_name, o.last_name, o.email, 'I', (SELECT as_of FROM t), TIMESTAMP '9999-12-31 23:59:59', 'Y'
FROM opening o, hw
