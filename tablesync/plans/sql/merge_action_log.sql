-- Action log of the null-safe hard-delete merge.
WITH latest AS (
    SELECT * FROM contact_snapshot WHERE load_no = (SELECT max(load_no) FROM contact_snapshot)
),
s AS (SELECT DISTINCT sk, first_name, last_name, email FROM latest),
amb AS (SELECT sk FROM s GROUP BY sk HAVING count(*) > 1),
su AS (SELECT * FROM s WHERE sk NOT IN (SELECT sk FROM amb)),
pairs AS (
    SELECT m.sk, m.first_name, m.last_name, m.email, m.status, m.fingerprint,
           su.first_name AS s_first_name, su.last_name AS s_last_name, su.email AS s_email,
           (m.first_name IS DISTINCT FROM su.first_name
            OR m.last_name IS DISTINCT FROM su.last_name
            OR m.email IS DISTINCT FROM su.email) AS chg
    FROM contact_mirror m JOIN su ON su.sk = m.sk
)
SELECT 'INSERT' AS action, sk, first_name, last_name, email, CAST(NULL AS BIGINT) AS tgt_sk
FROM su WHERE sk NOT IN (SELECT sk FROM contact_mirror)
UNION ALL
SELECT 'UPDATE', sk, s_first_name, s_last_name, s_email, sk FROM pairs WHERE chg
UNION ALL
SELECT 'DELETE', NULL, NULL, NULL, NULL, sk FROM contact_mirror WHERE sk NOT IN (SELECT sk FROM s)
