-- Country names as printable ASCII, stripped, upper case.
SELECT addr_id, updated_at, upper(trim(regexp_replace(country, '[^\x20-\x7E]', '', 'g'), ' ')) AS country FROM contact_address
