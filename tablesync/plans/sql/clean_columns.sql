-- Address text columns keeping printable ASCII only.
SELECT addr_id, updated_at, regexp_replace(address_line, '[^\x20-\x7E]', '', 'g') AS address_line,
       regexp_replace(city, '[^\x20-\x7E]', '', 'g') AS city, regexp_replace(country, '[^\x20-\x7E]', '', 'g') AS country
FROM contact_address
