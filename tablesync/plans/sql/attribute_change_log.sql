-- Attributes that each load changes, against the newest clear row since which no load lacked the contact.
WITH rows_ AS (SELECT DISTINCT load_no, sk, first_name, last_name, email FROM contact_snapshot),
held AS (SELECT load_no, sk, count(*) AS n FROM rows_ GROUP BY ALL),
clear AS (SELECT r.* FROM rows_ r JOIN held h USING (load_no, sk) WHERE h.n = 1),
pairs AS (
    SELECT s.load_no, s.sk, t.load_no AS old_load FROM clear s JOIN clear t ON t.sk = s.sk AND t.load_no < s.load_no
    WHERE (SELECT count(*) FROM held h WHERE h.sk = s.sk AND h.load_no > t.load_no AND h.load_no < s.load_no)
        = s.load_no - t.load_no - 1
    QUALIFY t.load_no = max(t.load_no) OVER (PARTITION BY s.load_no, s.sk)
),
tall AS (
    SELECT load_no, sk, 'first_name' AS column_name, first_name AS v FROM clear
    UNION ALL SELECT load_no, sk, 'last_name', last_name FROM clear
    UNION ALL SELECT load_no, sk, 'email', email FROM clear
)
SELECT p.load_no, p.sk, s.column_name, t.v AS old_value, s.v AS new_value
FROM pairs p
JOIN tall s ON s.sk = p.sk AND s.load_no = p.load_no
JOIN tall t ON t.sk = p.sk AND t.load_no = p.old_load AND t.column_name = s.column_name
WHERE t.v IS DISTINCT FROM s.v
