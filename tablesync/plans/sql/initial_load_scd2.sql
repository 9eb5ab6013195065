-- First type-2 load: history from load 1 at its load time.
WITH s AS (SELECT DISTINCT sk, first_name, last_name, email FROM contact_snapshot WHERE load_no = 1),
t AS (SELECT as_of FROM load_runs WHERE load_no = 1 AND outcome = 'succeeded'),
amb AS (
    SELECT first_name, last_name FROM s
    WHERE first_name IS NOT NULL AND last_name IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
),
su AS (
    SELECT * FROM s
    WHERE NOT EXISTS (SELECT 1 FROM amb WHERE amb.first_name = s.first_name AND amb.last_name = s.last_name)
)
SELECT row_number() OVER (ORDER BY sk, first_name NULLS FIRST, last_name NULLS FIRST, email NULLS FIRST) AS sk,
       first_name, last_name, email, 'I' AS status, (SELECT as_of FROM t) AS valid_from,
       TIMESTAMP '9999-12-31 23:59:59' AS valid_to, 'Y' AS is_current
FROM su
