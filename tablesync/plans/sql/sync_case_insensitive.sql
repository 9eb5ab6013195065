-- Natural-key sync comparing strings without case and trailing spaces.
WITH latest AS (
    SELECT * FROM contact_snapshot WHERE load_no = (SELECT max(load_no) FROM contact_snapshot)
),
s0 AS (SELECT DISTINCT sk, first_name, last_name, email FROM latest),
s AS (
    SELECT sk, first_name, last_name, email FROM (
        SELECT *, row_number() OVER (
            PARTITION BY sk, lower(rtrim(first_name, ' ')), lower(rtrim(last_name, ' ')), lower(rtrim(email, ' '))
            ORDER BY first_name NULLS FIRST, last_name NULLS FIRST, email NULLS FIRST) AS rn
        FROM s0) WHERE rn = 1
),
amb AS (
    SELECT k1, k2 FROM (SELECT lower(rtrim(first_name, ' ')) AS k1, lower(rtrim(last_name, ' ')) AS k2 FROM s) WHERE k1 IS NOT NULL AND k2 IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
    UNION
    SELECT k1, k2 FROM (SELECT lower(rtrim(first_name, ' ')) AS k1, lower(rtrim(last_name, ' ')) AS k2 FROM contact_target) WHERE k1 IS NOT NULL AND k2 IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
),
su AS (SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM amb WHERE amb.k1 = lower(rtrim(s.first_name, ' ')) AND amb.k2 = lower(rtrim(s.last_name, ' ')))),
tu AS (SELECT * FROM contact_target t WHERE NOT EXISTS (SELECT 1 FROM amb WHERE amb.k1 = lower(rtrim(t.first_name, ' ')) AND amb.k2 = lower(rtrim(t.last_name, ' ')))),
matched AS (
    SELECT tu.sk, tu.first_name, tu.last_name, tu.email, tu.status, su.sk AS src_sk,
           su.first_name AS s_first_name, su.last_name AS s_last_name, su.email AS s_email,
           (lower(rtrim(tu.first_name, ' ')) IS DISTINCT FROM lower(rtrim(su.first_name, ' ')) OR lower(rtrim(tu.last_name, ' ')) IS DISTINCT FROM lower(rtrim(su.last_name, ' ')) OR lower(rtrim(tu.email, ' ')) IS DISTINCT FROM lower(rtrim(su.email, ' '))) AS chg, (lower(rtrim(tu.first_name, ' ')) IS DISTINCT FROM lower(rtrim(su.first_name, ' ')) OR lower(rtrim(tu.last_name, ' ')) IS DISTINCT FROM lower(rtrim(su.last_name, ' ')) OR lower(rtrim(tu.email, ' ')) IS DISTINCT FROM lower(rtrim(su.email, ' '))) AS real_chg
    FROM su JOIN tu ON lower(rtrim(su.first_name, ' ')) = lower(rtrim(tu.first_name, ' ')) AND lower(rtrim(su.last_name, ' ')) = lower(rtrim(tu.last_name, ' '))
),
ins AS (SELECT * FROM su WHERE NOT EXISTS (SELECT 1 FROM tu WHERE lower(rtrim(tu.first_name, ' ')) = lower(rtrim(su.first_name, ' ')) AND lower(rtrim(tu.last_name, ' ')) = lower(rtrim(su.last_name, ' ')))),
gone AS (SELECT * FROM tu WHERE NOT EXISTS (SELECT 1 FROM su WHERE lower(rtrim(tu.first_name, ' ')) = lower(rtrim(su.first_name, ' ')) AND lower(rtrim(tu.last_name, ' ')) = lower(rtrim(su.last_name, ' ')))),
hw AS (SELECT coalesce(max(sk), 0) AS top FROM contact_target)
SELECT t.sk, t.first_name, t.last_name, t.email, t.status
FROM contact_target t WHERE EXISTS (SELECT 1 FROM amb WHERE amb.k1 = lower(rtrim(t.first_name, ' ')) AND amb.k2 = lower(rtrim(t.last_name, ' ')))
UNION ALL
SELECT sk,
       CASE WHEN chg THEN s_first_name ELSE first_name END,
       CASE WHEN chg THEN s_last_name ELSE last_name END,
       CASE WHEN chg THEN s_email ELSE email END,
       CASE WHEN chg THEN 'U' ELSE status END
FROM matched
UNION ALL
SELECT hw.top + row_number() OVER (
           ORDER BY ins.sk, ins.first_name NULLS FIRST, ins.last_name NULLS FIRST, ins.email NULLS FIRST),
       ins.first_name, ins.last_name, ins.email, 'I'
FROM ins, hw
