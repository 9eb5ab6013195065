-- Every version by natural key, then validity start, then key.
SELECT row_number() OVER (ORDER BY first_name NULLS FIRST, last_name NULLS FIRST, valid_from NULLS FIRST, sk NULLS FIRST) AS pos,
       sk, first_name, last_name, email, status, valid_from, valid_to, is_current
FROM contact_dim
