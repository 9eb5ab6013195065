-- Mirror rows whose stored fingerprint is missing or stale.
SELECT sk, stored, expected, CASE WHEN stored IS NULL THEN 'missing' ELSE 'stale' END AS problem
FROM (SELECT sk, fingerprint AS stored, md5(concat_ws('|',
        'V' || CAST(length(CAST(sk AS VARCHAR)) AS VARCHAR) || ':' || CAST(sk AS VARCHAR),
        CASE WHEN first_name IS NULL THEN 'N' ELSE 'V' || CAST(length(first_name) AS VARCHAR) || ':' || first_name END,
        CASE WHEN last_name IS NULL THEN 'N' ELSE 'V' || CAST(length(last_name) AS VARCHAR) || ':' || last_name END,
        CASE WHEN email IS NULL THEN 'N' ELSE 'V' || CAST(length(email) AS VARCHAR) || ':' || email END)) AS expected FROM contact_mirror)
WHERE stored IS NULL OR stored <> expected
