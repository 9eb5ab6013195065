-- Shared-key merge against the fingerprint stored in contact_mirror.
WITH latest AS (
    SELECT * FROM contact_snapshot WHERE load_no = (SELECT max(load_no) FROM contact_snapshot)
),
s AS (SELECT DISTINCT sk, first_name, last_name, email FROM latest),
amb AS (SELECT sk FROM s GROUP BY sk HAVING count(*) > 1),
su AS (SELECT * FROM s WHERE sk NOT IN (SELECT sk FROM amb)),
pairs AS (
    SELECT m.sk, m.first_name, m.last_name, m.email, m.status, m.fingerprint,
           su.first_name AS s_first_name, su.last_name AS s_last_name, su.email AS s_email,
           (m.fingerprint IS NOT NULL AND m.fingerprint <> md5(concat_ws('|',
        'V' || CAST(length(CAST(su.sk AS VARCHAR)) AS VARCHAR) || ':' || CAST(su.sk AS VARCHAR),
        CASE WHEN su.first_name IS NULL THEN 'N' ELSE 'V' || CAST(length(su.first_name) AS VARCHAR) || ':' || su.first_name END,
        CASE WHEN su.last_name IS NULL THEN 'N' ELSE 'V' || CAST(length(su.last_name) AS VARCHAR) || ':' || su.last_name END,
        CASE WHEN su.email IS NULL THEN 'N' ELSE 'V' || CAST(length(su.email) AS VARCHAR) || ':' || su.email END))) AS chg
    FROM contact_mirror m JOIN su ON su.sk = m.sk
)
SELECT sk, first_name, last_name, email, status, fingerprint FROM contact_mirror WHERE sk IN (SELECT sk FROM amb)
UNION ALL
SELECT sk,
       CASE WHEN chg THEN s_first_name ELSE first_name END,
       CASE WHEN chg THEN s_last_name ELSE last_name END,
       CASE WHEN chg THEN s_email ELSE email END,
       CASE WHEN chg THEN 'U' ELSE status END,
       CASE WHEN chg THEN md5(concat_ws('|',
        'V' || CAST(length(CAST(sk AS VARCHAR)) AS VARCHAR) || ':' || CAST(sk AS VARCHAR),
        CASE WHEN s_first_name IS NULL THEN 'N' ELSE 'V' || CAST(length(s_first_name) AS VARCHAR) || ':' || s_first_name END,
        CASE WHEN s_last_name IS NULL THEN 'N' ELSE 'V' || CAST(length(s_last_name) AS VARCHAR) || ':' || s_last_name END,
        CASE WHEN s_email IS NULL THEN 'N' ELSE 'V' || CAST(length(s_email) AS VARCHAR) || ':' || s_email END)) ELSE fingerprint END
FROM pairs
UNION ALL
SELECT sk, first_name, last_name, email, 'I', md5(concat_ws('|',
        'V' || CAST(length(CAST(sk AS VARCHAR)) AS VARCHAR) || ':' || CAST(sk AS VARCHAR),
        CASE WHEN first_name IS NULL THEN 'N' ELSE 'V' || CAST(length(first_name) AS VARCHAR) || ':' || first_name END,
        CASE WHEN last_name IS NULL THEN 'N' ELSE 'V' || CAST(length(last_name) AS VARCHAR) || ':' || last_name END,
        CASE WHEN email IS NULL THEN 'N' ELSE 'V' || CAST(length(email) AS VARCHAR) || ':' || email END)) FROM su WHERE sk NOT IN (SELECT sk FROM contact_mirror)
