SELECT *
FROM dim_drug
WHERE ndc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ndc ORDER BY drug_sk DESC) = 1
