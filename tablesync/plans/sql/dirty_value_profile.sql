-- Dirt profile of the text columns before cleansing.
SELECT 'contact_snapshot' AS table_name, 'first_name' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE first_name IS NULL) AS n_null,
       count(*) FILTER (WHERE regexp_matches(first_name, '[^\x20-\x7E]')) AS n_nonprint,
       count(*) FILTER (WHERE starts_with(first_name, ' ') OR ends_with(first_name, ' ')) AS n_padded,
       count(*) FILTER (WHERE length(first_name) > 8000) AS n_long,
       count(*) FILTER (WHERE trim(regexp_replace(first_name, '[^\x20-\x7E]', '', 'g'), ' ') <> first_name) AS n_changed
FROM contact_snapshot
UNION ALL
SELECT 'contact_snapshot' AS table_name, 'last_name' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE last_name IS NULL) AS n_null,
       count(*) FILTER (WHERE regexp_matches(last_name, '[^\x20-\x7E]')) AS n_nonprint,
       count(*) FILTER (WHERE starts_with(last_name, ' ') OR ends_with(last_name, ' ')) AS n_padded,
       count(*) FILTER (WHERE length(last_name) > 8000) AS n_long,
       count(*) FILTER (WHERE trim(regexp_replace(last_name, '[^\x20-\x7E]', '', 'g'), ' ') <> last_name) AS n_changed
FROM contact_snapshot
UNION ALL
SELECT 'contact_snapshot' AS table_name, 'email' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE email IS NULL) AS n_null,
       count(*) FILTER (WHERE regexp_matches(email, '[^\x20-\x7E]')) AS n_nonprint,
       count(*) FILTER (WHERE starts_with(email, ' ') OR ends_with(email, ' ')) AS n_padded,
       count(*) FILTER (WHERE length(email) > 8000) AS n_long,
       count(*) FILTER (WHERE trim(regexp_replace(email, '[^\x20-\x7E]', '', 'g'), ' ') <> email) AS n_changed
FROM contact_snapshot
UNION ALL
SELECT 'contact_address' AS table_name, 'address_line' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE address_line IS NULL) AS n_null,
       count(*) FILTER (WHERE regexp_matches(address_line, '[^\x20-\x7E]')) AS n_nonprint,
       count(*) FILTER (WHERE starts_with(address_line, ' ') OR ends_with(address_line, ' ')) AS n_padded,
       count(*) FILTER (WHERE length(address_line) > 8000) AS n_long,
       count(*) FILTER (WHERE trim(regexp_replace(address_line, '[^\x20-\x7E]', '', 'g'), ' ') <> address_line) AS n_changed
FROM contact_address
UNION ALL
SELECT 'contact_address' AS table_name, 'city' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE city IS NULL) AS n_null,
       count(*) FILTER (WHERE regexp_matches(city, '[^\x20-\x7E]')) AS n_nonprint,
       count(*) FILTER (WHERE starts_with(city, ' ') OR ends_with(city, ' ')) AS n_padded,
       count(*) FILTER (WHERE length(city) > 8000) AS n_long,
       count(*) FILTER (WHERE trim(regexp_replace(city, '[^\x20-\x7E]', '', 'g'), ' ') <> city) AS n_changed
FROM contact_address
UNION ALL
SELECT 'contact_address' AS table_name, 'country' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE country IS NULL) AS n_null,
       count(*) FILTER (WHERE regexp_matches(country, '[^\x20-\x7E]')) AS n_nonprint,
       count(*) FILTER (WHERE starts_with(country, ' ') OR ends_with(country, ' ')) AS n_padded,
       count(*) FILTER (WHERE length(country) > 8000) AS n_long,
       count(*) FILTER (WHERE trim(regexp_replace(country, '[^\x20-\x7E]', '', 'g'), ' ') <> country) AS n_changed
FROM contact_address
