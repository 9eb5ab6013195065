-- Newest version of each address known at the last load, cleansed.
WITH cutoff AS (SELECT max(as_of) AS t FROM load_runs WHERE outcome = 'succeeded'),
a AS (SELECT * FROM contact_address WHERE updated_at <= (SELECT t FROM cutoff)),
newest AS (SELECT addr_id, max(updated_at) AS u FROM a GROUP BY 1),
latest AS (SELECT DISTINCT a.* FROM a JOIN newest n ON n.addr_id = a.addr_id AND n.u = a.updated_at)
SELECT addr_id, sk,
       trim(regexp_replace(address_line, '[^\x20-\x7E]', '', 'g'), ' ') AS address_line,
       trim(regexp_replace(city, '[^\x20-\x7E]', '', 'g'), ' ') AS city,
       upper(trim(regexp_replace(country, '[^\x20-\x7E]', '', 'g'), ' ')) AS country,
       updated_at
FROM latest
