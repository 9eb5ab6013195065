-- Address lines without the literal characters '^', 'a', '-' and 'f'.
SELECT addr_id, updated_at, regexp_replace(address_line, '[\^a\-f]', '', 'g') AS address_line FROM contact_address
