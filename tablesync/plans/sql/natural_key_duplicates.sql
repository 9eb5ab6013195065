-- Natural keys of the latest extract held by several contacts.
SELECT first_name, last_name, count(DISTINCT sk) AS n_sk, count(*) AS n_rows
FROM (SELECT * FROM contact_snapshot WHERE load_no = (SELECT max(load_no) FROM contact_snapshot))
WHERE first_name IS NOT NULL AND last_name IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT sk) > 1
