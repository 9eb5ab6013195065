-- The SQL cleanser over the latest extract.
SELECT sk,
       regexp_replace(first_name, '[^\x20-\x7E]', '', 'g') AS first_name,
       trim(regexp_replace(last_name, '[^\x20-\x7E]', '', 'g'), ' ') AS last_name,
       lower(regexp_replace(email, '[^\x21-\x7E]', '', 'g')) AS email
FROM (SELECT * FROM contact_snapshot WHERE load_no = (SELECT max(load_no) FROM contact_snapshot))
