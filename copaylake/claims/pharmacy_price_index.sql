WITH used AS (
    SELECT
        pharmacy_sk,
        paid_amount::decimal(18, 2) + member_oop_amount::decimal(18, 2) AS cost,
        quantity * (sum(cost) OVER drug)::double / sum(quantity) OVER drug AS expected
    FROM $standing_claims
    WHERE pharmacy_sk IS NOT NULL AND ndc IS NOT NULL AND quantity > 0
        AND paid_amount IS NOT NULL AND member_oop_amount IS NOT NULL
    WINDOW drug AS (PARTITION BY ndc)
)
SELECT
    pharmacy_sk,
    pharmacy_type,
    preferred_network_flag,
    count(*) AS claim_cnt,
    sum(cost)::double AS actual_cost,
    sum(expected) AS expected_cost,
    actual_cost / nullif(expected_cost, 0) AS price_index
FROM used LEFT JOIN dim_pharmacy USING (pharmacy_sk)
GROUP BY pharmacy_sk, pharmacy_type, preferred_network_flag
