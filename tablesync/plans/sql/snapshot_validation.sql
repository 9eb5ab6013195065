-- Rows a load must dedupe or quarantine, per extract.
WITH d AS (
    SELECT load_no, sk, first_name, last_name, email, extracted_at, count(*) AS copies
    FROM contact_snapshot GROUP BY ALL
)
SELECT load_no, sk, first_name, last_name, email, extracted_at, 'repeated' AS problem, copies FROM d WHERE copies > 1
UNION ALL
SELECT load_no, sk, first_name, last_name, email, extracted_at, 'conflicting_sk', copies FROM d
WHERE EXISTS (
    SELECT 1 FROM d x WHERE x.load_no = d.load_no AND x.sk = d.sk
      AND (x.first_name IS DISTINCT FROM d.first_name OR x.last_name IS DISTINCT FROM d.last_name
           OR x.email IS DISTINCT FROM d.email))
UNION ALL
SELECT load_no, sk, first_name, last_name, email, extracted_at, 'ambiguous_key', copies FROM d
WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND EXISTS (
    SELECT 1 FROM d x WHERE x.load_no = d.load_no AND x.first_name = d.first_name AND x.last_name = d.last_name
      AND (x.sk IS DISTINCT FROM d.sk OR x.email IS DISTINCT FROM d.email OR x.extracted_at IS DISTINCT FROM d.extracted_at))
