-- Address lines without control characters.
SELECT addr_id, updated_at, regexp_replace(address_line, '[\x00-\x1F\x7F]', '', 'g') AS address_line FROM contact_address
