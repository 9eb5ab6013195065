-- Latest extract's email keeping only visible ASCII.
SELECT sk, regexp_replace(email, '[^\x21-\x7E]', '', 'g') AS email FROM (SELECT * FROM contact_snapshot WHERE load_no = (SELECT max(load_no) FROM contact_snapshot))
