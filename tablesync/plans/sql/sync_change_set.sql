-- Change set of the null-safe hard-delete sync.
WITH latest AS (
    SELECT * FROM contact_snapshot WHERE load_no = (SELECT max(load_no) FROM contact_snapshot)
),
s AS (SELECT DISTINCT sk, first_name, last_name, email FROM latest),
amb AS (
    SELECT k1, k2 FROM (SELECT first_name AS k1, last_name AS k2 FROM s) WHERE k1 IS NOT NULL AND k2 IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
    UNION
    SELECT k1, k2 FROM (SELECT first_name AS k1, last_name AS k2 FROM contact_target) WHERE k1 IS NOT NULL AND k2 IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
),
su AS (SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM amb WHERE amb.k1 = s.first_name AND amb.k2 = s.last_name)),
tu AS (SELECT * FROM contact_target t WHERE NOT EXISTS (SELECT 1 FROM amb WHERE amb.k1 = t.first_name AND amb.k2 = t.last_name)),
matched AS (
    SELECT tu.sk, tu.first_name, tu.last_name, tu.email, tu.status, su.sk AS src_sk,
           su.first_name AS s_first_name, su.last_name AS s_last_name, su.email AS s_email,
           (tu.first_name IS DISTINCT FROM su.first_name OR tu.last_name IS DISTINCT FROM su.last_name OR tu.email IS DISTINCT FROM su.email) AS chg, (tu.first_name IS DISTINCT FROM su.first_name OR tu.last_name IS DISTINCT FROM su.last_name OR tu.email IS DISTINCT FROM su.email) AS real_chg
    FROM su JOIN tu ON su.first_name = tu.first_name AND su.last_name = tu.last_name
),
ins AS (SELECT * FROM su WHERE NOT EXISTS (SELECT 1 FROM tu WHERE tu.first_name = su.first_name AND tu.last_name = su.last_name)),
gone AS (SELECT * FROM tu WHERE NOT EXISTS (SELECT 1 FROM su WHERE tu.first_name = su.first_name AND tu.last_name = su.last_name)),
hw AS (SELECT coalesce(max(sk), 0) AS top FROM contact_target)
SELECT 'INSERT' AS action, ins.sk AS src_sk, CAST(NULL AS BIGINT) AS tgt_sk, CASE WHEN ins.first_name IS NULL AND ins.last_name IS NULL AND ins.email IS NULL THEN 0 ELSE 1 END AS changed FROM ins
UNION ALL
SELECT 'UPDATE', src_sk, sk, 1 FROM matched WHERE chg
UNION ALL
SELECT 'DELETE', NULL, gone.sk, CASE WHEN gone.first_name IS NULL AND gone.last_name IS NULL AND gone.email IS NULL THEN 0 ELSE 1 END FROM gone
