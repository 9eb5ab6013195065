-- City names as printable ASCII without outer spaces.
SELECT addr_id, updated_at, trim(regexp_replace(city, '[^\x20-\x7E]', '', 'g'), ' ') AS city FROM contact_address
