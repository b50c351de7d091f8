WITH
links (link, child_table, child_column, parent_table) AS (VALUES
    (1, 'fact_price_quote', 'plan_id', 'dim_plan'),
    (2, 'formulary_rule', 'plan_id', 'dim_plan'),
    (3, 'fact_price_quote', 'drug_ndc', 'dim_drug'),
    (4, 'fact_covered_alternative', 'alt_drug_ndc', 'dim_drug'),
    (5, 'fact_claim', 'ndc', 'dim_drug'),
    (6, 'fact_claim', 'member_sk', 'dim_member'),
    (7, 'fact_claim', 'pharmacy_sk', 'dim_pharmacy'),
    (8, 'fact_benefit_request', 'prescriber_sk', 'dim_prescriber'),
    (9, 'fact_covered_alternative', 'transaction_id', 'fact_price_quote'),
    (10, 'pa_request', 'transaction_id', 'fact_price_quote'),
    (11, 'fact_price_quote', 'transaction_id', 'fact_benefit_request'),
    (12, 'audit_event', 'transaction_id', 'fact_benefit_request')
),
uses (link, key, found) AS (
    SELECT 1, plan_id, plan_id IN (SELECT plan_id FROM dim_plan) FROM fact_price_quote
    UNION ALL SELECT 2, plan_id, plan_id IN (SELECT plan_id FROM dim_plan) FROM formulary_rule
    UNION ALL SELECT 3, drug_ndc, drug_ndc IN (SELECT ndc FROM dim_drug) FROM fact_price_quote
    UNION ALL SELECT 4, alt_drug_ndc, alt_drug_ndc IN (SELECT ndc FROM dim_drug) FROM fact_covered_alternative
    UNION ALL SELECT 5, ndc, ndc IN (SELECT ndc FROM dim_drug) FROM fact_claim
    UNION ALL SELECT 6, member_sk::varchar, member_sk IN (SELECT member_sk FROM dim_member) FROM fact_claim
    UNION ALL SELECT 7, pharmacy_sk::varchar, pharmacy_sk IN (SELECT pharmacy_sk FROM dim_pharmacy)
        FROM fact_claim
    UNION ALL SELECT 8, prescriber_sk::varchar, prescriber_sk IN (SELECT prescriber_sk FROM dim_prescriber)
        FROM fact_benefit_request
    UNION ALL SELECT 9, transaction_id, transaction_id IN (SELECT transaction_id FROM fact_price_quote)
        FROM fact_covered_alternative
    UNION ALL SELECT 10, transaction_id, transaction_id IN (SELECT transaction_id FROM fact_price_quote)
        FROM pa_request
    UNION ALL SELECT 11, transaction_id, transaction_id IN (SELECT transaction_id FROM fact_benefit_request)
        FROM fact_price_quote
    UNION ALL SELECT 12, transaction_id, transaction_id IN (SELECT transaction_id FROM fact_benefit_request)
        FROM audit_event
)
SELECT
    child_table,
    child_column,
    parent_table,
    count(u.link) AS row_cnt,
    count(u.link) - count(key) AS null_cnt,
    count(key) FILTER (found IS NOT TRUE) AS orphan_cnt,
    count(DISTINCT key) FILTER (found IS NOT TRUE) AS orphan_key_cnt
FROM links l LEFT JOIN uses u ON u.link = l.link
GROUP BY ALL
