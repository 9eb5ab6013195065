-- Latest extract cleansed to printable ASCII without outer spaces, then merged null-safely.
WITH latest AS (
    SELECT * FROM contact_snapshot WHERE load_no = (SELECT max(load_no) FROM contact_snapshot)
),
s AS (
    SELECT DISTINCT sk, trim(regexp_replace(first_name, '[^\x20-\x7E]', '', 'g'), ' ') AS first_name, trim(regexp_replace(last_name, '[^\x20-\x7E]', '', 'g'), ' ') AS last_name,
           trim(regexp_replace(email, '[^\x20-\x7E]', '', 'g'), ' ') AS email
    FROM latest
),
amb AS (SELECT sk FROM s GROUP BY sk HAVING count(*) > 1),
su AS (SELECT * FROM s WHERE sk NOT IN (SELECT sk FROM amb)),
pairs AS (
    SELECT m.sk, m.first_name, m.last_name, m.email, m.status,
           su.first_name AS s_first_name, su.last_name AS s_last_name, su.email AS s_email,
           (m.first_name IS DISTINCT FROM su.first_name
            OR m.last_name IS DISTINCT FROM su.last_name
            OR m.email IS DISTINCT FROM su.email) AS chg
    FROM contact_mirror m JOIN su ON su.sk = m.sk
)
SELECT sk, first_name, last_name, email, status FROM contact_mirror WHERE sk IN (SELECT sk FROM amb)
UNION ALL
SELECT sk,
       CASE WHEN chg THEN s_first_name ELSE first_name END,
       CASE WHEN chg THEN s_last_name ELSE last_name END,
       CASE WHEN chg THEN s_email ELSE email END,
       CASE WHEN chg THEN 'U' ELSE status END
FROM pairs
UNION ALL
SELECT sk, first_name, last_name, email, 'I' FROM su WHERE sk NOT IN (SELECT sk FROM contact_mirror)
