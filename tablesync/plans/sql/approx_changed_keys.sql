-- Exact per-load counts of contacts inserted, deleted and changed since the previous load.
WITH st AS (SELECT DISTINCT load_no, sk, first_name, last_name, email FROM contact_snapshot),
ids AS (SELECT DISTINCT load_no, sk FROM st),
ks AS (SELECT DISTINCT load_no AS k FROM contact_snapshot WHERE load_no >= 2),
cur AS (SELECT load_no AS k, sk, first_name, last_name, email FROM st),
prev AS (SELECT load_no + 1 AS k, sk, first_name, last_name, email FROM st),
diff AS (
    SELECT DISTINCT k, sk FROM (
        SELECT k, sk FROM (SELECT * FROM cur EXCEPT SELECT * FROM prev)
        UNION ALL
        SELECT k, sk FROM (SELECT * FROM prev EXCEPT SELECT * FROM cur))
)
SELECT ks.k AS load_no,
       CAST((SELECT count(*) FROM ids c WHERE c.load_no = ks.k
             AND NOT EXISTS (SELECT 1 FROM ids p WHERE p.load_no = ks.k - 1 AND p.sk = c.sk)) AS DOUBLE) AS inserted,
       CAST((SELECT count(*) FROM ids p WHERE p.load_no = ks.k - 1
             AND NOT EXISTS (SELECT 1 FROM ids c WHERE c.load_no = ks.k AND c.sk = p.sk)) AS DOUBLE) AS deleted,
       CAST((SELECT count(*) FROM ids c JOIN ids p ON p.sk = c.sk AND p.load_no = c.load_no - 1
             JOIN diff ON diff.k = c.load_no AND diff.sk = c.sk WHERE c.load_no = ks.k) AS DOUBLE) AS changed
FROM ks
