-- Own-key target without rows whose lower-cased email ends with '.invalid'.
SELECT sk, first_name, last_name, email, status FROM contact_target
WHERE NOT coalesce(ends_with(lower(email), '.invalid'), false)
