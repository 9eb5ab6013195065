-- The contact version valid at each address update, or why there is no single one.
WITH updates AS (SELECT DISTINCT addr_id, updated_at, sk FROM contact_address),
seen AS (
    SELECT u.*, (SELECT arg_max(load_no, as_of) FROM load_runs r
                 WHERE r.outcome = 'succeeded' AND r.as_of <= u.updated_at) AS k
    FROM updates u
),
contacts AS (SELECT DISTINCT load_no, sk, first_name, last_name FROM contact_snapshot),
found AS (
    SELECT s.addr_id, s.updated_at, count(c.sk) AS contacts, count(DISTINCT d.sk) AS versions, min(d.sk) AS version
    FROM seen s
    LEFT JOIN contacts c ON c.load_no = s.k AND c.sk = s.sk
    LEFT JOIN contact_dim d ON d.first_name = c.first_name AND d.last_name = c.last_name
         AND d.valid_from <= s.updated_at AND s.updated_at < d.valid_to
    GROUP BY ALL
)
SELECT addr_id, updated_at, CASE WHEN versions = 1 THEN version END AS contact_key,
       CASE WHEN contacts = 0 THEN 'no_contact' WHEN versions = 0 THEN 'no_version'
            WHEN versions = 1 THEN 'matched' ELSE 'ambiguous' END AS outcome
FROM found
