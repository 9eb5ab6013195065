-- Own-key target with emails stripped and lower-cased where they differ.
SELECT sk, first_name, last_name,
       CASE WHEN email IS NOT NULL AND email <> lower(trim(email, ' ')) THEN lower(trim(email, ' ')) ELSE email END AS email,
       status
FROM contact_target
