SELECT * EXCLUDE (first_name, last_name, dob, ssn, email) FROM dim_member
