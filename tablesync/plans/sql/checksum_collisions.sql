-- 32-bit fingerprint prefixes shared by several distinct tuples over all extracts.
SELECT substr(md5(concat_ws('|',
        'V' || CAST(length(CAST(sk AS VARCHAR)) AS VARCHAR) || ':' || CAST(sk AS VARCHAR),
        CASE WHEN first_name IS NULL THEN 'N' ELSE 'V' || CAST(length(first_name) AS VARCHAR) || ':' || first_name END,
        CASE WHEN last_name IS NULL THEN 'N' ELSE 'V' || CAST(length(last_name) AS VARCHAR) || ':' || last_name END,
        CASE WHEN email IS NULL THEN 'N' ELSE 'V' || CAST(length(email) AS VARCHAR) || ':' || email END)), 1, 8) AS fp_prefix, count(*) AS n_rows
FROM (SELECT DISTINCT sk, first_name, last_name, email FROM contact_snapshot)
GROUP BY 1 HAVING count(*) > 1
