WITH
savings AS (
    SELECT patient_plan_type, drug_ndc, price_quote - (
        SELECT min(alt_price_quote) FROM fact_covered_alternative a
        WHERE a.transaction_id = q.transaction_id AND alt_price_quote >= 0
    ) AS saving
    FROM $current_quotes q
),
drugs AS (
    SELECT patient_plan_type, drug_ndc, count(*) AS txn_cnt, round(sum(saving), 2) AS savings_total
    FROM savings
    WHERE drug_ndc IS NOT NULL AND saving > 0
    GROUP BY ALL
)
SELECT
    patient_plan_type,
    (row_number() OVER (PARTITION BY patient_plan_type ORDER BY savings_total DESC, drug_ndc))::int
        AS savings_rank,
    drug_ndc,
    txn_cnt,
    savings_total
FROM drugs
QUALIFY savings_rank <= 10
