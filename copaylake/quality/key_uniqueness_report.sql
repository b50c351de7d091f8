WITH
feeds (table_name, key_column) AS (VALUES
    ('dim_member', 'member_id'), ('dim_plan', 'plan_id'), ('dim_drug', 'ndc'), ('dim_pharmacy', 'pharmacy_id'),
    ('dim_prescriber', 'prescriber_id'), ('fact_benefit_request', 'transaction_id'),
    ('fact_price_quote', 'transaction_id'), ('fact_covered_alternative', 'alt_row_id'),
    ('fact_claim', 'claim_id'), ('formulary_rule', 'rule_id'), ('pa_request', 'pa_request_id'),
    ('audit_event', 'audit_event_id')
),
keys (table_name, key, copies, versions) AS (
    SELECT 'dim_member', member_id, count(*), count(DISTINCT t) FROM dim_member t GROUP BY ALL
    UNION ALL SELECT 'dim_plan', plan_id, count(*), count(DISTINCT t) FROM dim_plan t GROUP BY ALL
    UNION ALL SELECT 'dim_drug', ndc, count(*), count(DISTINCT t) FROM dim_drug t GROUP BY ALL
    UNION ALL SELECT 'dim_pharmacy', pharmacy_id, count(*), count(DISTINCT t) FROM dim_pharmacy t GROUP BY ALL
    UNION ALL SELECT 'dim_prescriber', prescriber_id, count(*), count(DISTINCT t)
        FROM dim_prescriber t GROUP BY ALL
    UNION ALL SELECT 'fact_benefit_request', transaction_id, count(*), count(DISTINCT t)
        FROM fact_benefit_request t GROUP BY ALL
    UNION ALL SELECT 'fact_price_quote', transaction_id, count(*), count(DISTINCT t)
        FROM fact_price_quote t GROUP BY ALL
    UNION ALL SELECT 'fact_covered_alternative', alt_row_id, count(*), count(DISTINCT t)
        FROM fact_covered_alternative t GROUP BY ALL
    UNION ALL SELECT 'fact_claim', claim_id, count(*), count(DISTINCT t) FROM fact_claim t GROUP BY ALL
    UNION ALL SELECT 'formulary_rule', rule_id, count(*), count(DISTINCT t) FROM formulary_rule t GROUP BY ALL
    UNION ALL SELECT 'pa_request', pa_request_id, count(*), count(DISTINCT t) FROM pa_request t GROUP BY ALL
    UNION ALL SELECT 'audit_event', audit_event_id, count(*), count(DISTINCT t) FROM audit_event t GROUP BY ALL
)
SELECT
    table_name,
    key_column,
    coalesce(sum(copies), 0)::bigint AS row_cnt,
    coalesce(sum(copies) FILTER (key IS NULL), 0)::bigint AS null_key_cnt,
    count(key) AS key_cnt,
    count(key) FILTER (copies > 1) AS repeated_key_cnt,
    count(key) FILTER (versions > 1) AS conflicting_key_cnt
FROM feeds LEFT JOIN keys USING (table_name)
GROUP BY ALL
