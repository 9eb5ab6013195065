-- Address rows containing 'Suite', raw beside cleansed.
SELECT addr_id, updated_at, address_line,
       trim(regexp_replace(address_line, '[^\x20-\x7E]', '', 'g'), ' ') AS address_line_clean
FROM contact_address WHERE strpos(address_line, 'Suite') > 0
