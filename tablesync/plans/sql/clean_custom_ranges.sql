-- Names of the newest extract keeping U+0020 to U+007E and U+00C0 to U+00FF, without outer spaces.
SELECT sk,
       trim(regexp_replace(first_name, '[^\x{20}-\x{7E}\x{C0}-\x{FF}]', '', 'g'), ' ') AS first_name,
       trim(regexp_replace(last_name, '[^\x{20}-\x{7E}\x{C0}-\x{FF}]', '', 'g'), ' ') AS last_name
FROM contact_snapshot WHERE load_no = (SELECT max(load_no) FROM contact_snapshot)
