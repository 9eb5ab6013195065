-- Distinct rows of the latest extract numbered 1..n.
SELECT row_number() OVER (ORDER BY sk NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST, email NULLS FIRST) AS new_sk,
       sk, first_name, last_name, email
FROM (SELECT DISTINCT * FROM (SELECT * FROM contact_snapshot WHERE load_no = (SELECT max(load_no) FROM contact_snapshot)))
