SELECT * EXCLUDE (npi, fax) FROM dim_prescriber
