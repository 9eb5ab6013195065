-- Versions of each cleansed address, as the load times knew them.
WITH loads AS (SELECT as_of AS t FROM load_runs WHERE outcome = 'succeeded'),
known AS (
    SELECT DISTINCT t, a.* FROM loads JOIN contact_address a ON a.updated_at <= t
    QUALIFY rank() OVER (PARTITION BY t, addr_id ORDER BY updated_at DESC) = 1
),
clean AS (
    SELECT t, addr_id, sk,
           trim(regexp_replace(address_line, '[^\x20-\x7E]', '', 'g'), ' ') AS address_line,
           trim(regexp_replace(city, '[^\x20-\x7E]', '', 'g'), ' ') AS city,
           upper(trim(regexp_replace(country, '[^\x20-\x7E]', '', 'g'), ' ')) AS country
    FROM known
),
opened AS (
    SELECT * FROM clean
    WINDOW w AS (PARTITION BY addr_id ORDER BY t)
    QUALIFY row_number() OVER w = 1
         OR sk IS DISTINCT FROM lag(sk) OVER w
         OR address_line IS DISTINCT FROM lag(address_line) OVER w
         OR city IS DISTINCT FROM lag(city) OVER w
         OR country IS DISTINCT FROM lag(country) OVER w
),
closed AS (SELECT *, lead(t) OVER (PARTITION BY addr_id ORDER BY t) AS next FROM opened)
SELECT addr_id, sk, address_line, city, country,
       CASE WHEN next IS NULL THEN 'I' ELSE 'U' END AS status,
       t AS valid_from,
       coalesce(next, TIMESTAMP '9999-12-31 23:59:59') AS valid_to,
       CASE WHEN next IS NULL THEN 'Y' ELSE 'N' END AS is_current
FROM closed
