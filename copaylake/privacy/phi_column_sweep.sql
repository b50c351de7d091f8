WITH exposed AS (
    SELECT 'dim_member' AS table_name, count(*) AS row_cnt,
        count(nullif(trim(COLUMNS(['first_name', 'last_name', 'dob', 'ssn', 'email'])::varchar, ' '), ''))
    FROM dim_member
    UNION ALL BY NAME
    SELECT 'dim_prescriber' AS table_name, count(*) AS row_cnt,
        count(nullif(trim(COLUMNS(['npi', 'fax']), ' '), ''))
    FROM dim_prescriber
    UNION ALL BY NAME
    SELECT 'fact_benefit_request' AS table_name, count(*) AS row_cnt,
        count(nullif(trim(ip_address, ' '), '')) AS ip_address
    FROM fact_benefit_request
)
SELECT table_name, column_name, row_cnt, exposed_cnt
FROM exposed UNPIVOT (exposed_cnt FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_cnt))))
