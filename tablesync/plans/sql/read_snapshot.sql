-- Latest extract projected to the load columns, values as stored.
SELECT sk, first_name, last_name, email FROM (SELECT * FROM contact_snapshot WHERE load_no = (SELECT max(load_no) FROM contact_snapshot))
