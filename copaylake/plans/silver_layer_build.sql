WITH nulls AS (
    SELECT 'fact_price_quote_silver' AS table_name, count(*) AS row_cnt, count(*) - count(COLUMNS(*))
    FROM $silver_price_quote
    UNION ALL BY NAME
    SELECT 'fact_covered_alternative_silver' AS table_name, count(*) AS row_cnt, count(*) - count(COLUMNS(*))
    FROM $silver_covered_alternative
    UNION ALL BY NAME
    SELECT 'fact_benefit_request_silver' AS table_name, count(*) AS row_cnt, count(*) - count(COLUMNS(*))
    FROM $silver_benefit_request
)
SELECT table_name, column_name, row_cnt, null_cnt
FROM nulls UNPIVOT (null_cnt FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_cnt))))
