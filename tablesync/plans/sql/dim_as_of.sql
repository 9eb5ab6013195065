-- Versions valid at 2026-03-15 00:00:00.
SELECT sk, first_name, last_name, email, valid_from, valid_to FROM contact_dim
WHERE valid_from <= TIMESTAMP '2026-03-15 00:00:00' AND TIMESTAMP '2026-03-15 00:00:00' < valid_to
