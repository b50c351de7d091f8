WITH
requests AS (
    SELECT
        prescriber_sk,
        transaction_id,
        ndc IN (SELECT ndc FROM $current_drugs WHERE is_generic = 'Y') AS is_generic,
        transaction_id IN (SELECT transaction_id FROM fact_price_quote WHERE price_quote >= 100) AS is_costly
    FROM fact_benefit_request
    WHERE transaction_id IS NOT NULL AND is_test IS DISTINCT FROM 'Y'
),
scores AS (
    SELECT
        prescriber_sk,
        specialty,
        count(DISTINCT transaction_id) AS txn_cnt,
        count(DISTINCT transaction_id) FILTER (is_generic) AS generic_cnt,
        count(DISTINCT transaction_id) FILTER (is_costly) AS high_cost_cnt,
        generic_cnt / txn_cnt AS generic_rate
    FROM dim_prescriber JOIN requests USING (prescriber_sk)
    GROUP BY prescriber_sk, specialty
)
SELECT *, (rank() OVER (PARTITION BY specialty ORDER BY generic_rate DESC))::int AS specialty_rank FROM scores
