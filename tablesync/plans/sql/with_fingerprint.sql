-- Distinct rows of the latest extract with their fingerprint.
SELECT sk, first_name, last_name, email, md5(concat_ws('|',
        'V' || CAST(length(CAST(sk AS VARCHAR)) AS VARCHAR) || ':' || CAST(sk AS VARCHAR),
        CASE WHEN first_name IS NULL THEN 'N' ELSE 'V' || CAST(length(first_name) AS VARCHAR) || ':' || first_name END,
        CASE WHEN last_name IS NULL THEN 'N' ELSE 'V' || CAST(length(last_name) AS VARCHAR) || ':' || last_name END,
        CASE WHEN email IS NULL THEN 'N' ELSE 'V' || CAST(length(email) AS VARCHAR) || ':' || email END)) AS fingerprint
FROM (SELECT DISTINCT * FROM (SELECT * FROM contact_snapshot WHERE load_no = (SELECT max(load_no) FROM contact_snapshot)))
