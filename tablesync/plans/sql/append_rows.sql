-- Mirror plus the latest extract's rows for contacts it lacks.
SELECT sk, first_name, last_name, email, status, fingerprint FROM contact_mirror
UNION ALL
SELECT sk, first_name, last_name, email, NULL, NULL
FROM (SELECT DISTINCT * FROM (SELECT * FROM contact_snapshot WHERE load_no = (SELECT max(load_no) FROM contact_snapshot))) WHERE sk NOT IN (SELECT sk FROM contact_mirror)
