WITH
facts (table_name, join_key, join_level) AS (VALUES
    ('fact_benefit_request', 'member_sk', 'member'), ('fact_price_quote', 'plan_id', 'plan'),
    ('fact_covered_alternative', NULL, NULL), ('fact_claim', 'member_sk', 'member'),
    ('formulary_rule', 'plan_id', 'plan'), ('pa_request', 'member_sk', 'member'), ('audit_event', NULL, NULL)
),
matches (table_name, members) AS (
    SELECT 'fact_benefit_request', (SELECT count(*) FROM dim_member m WHERE m.member_sk = f.member_sk)
        FROM fact_benefit_request f
    UNION ALL SELECT 'fact_price_quote', (SELECT count(*) FROM dim_member m WHERE m.plan_id = f.plan_id)
        FROM fact_price_quote f
    UNION ALL SELECT 'fact_covered_alternative', 0 FROM fact_covered_alternative
    UNION ALL SELECT 'fact_claim', (SELECT count(*) FROM dim_member m WHERE m.member_sk = f.member_sk)
        FROM fact_claim f
    UNION ALL SELECT 'formulary_rule', (SELECT count(*) FROM dim_member m WHERE m.plan_id = f.plan_id)
        FROM formulary_rule f
    UNION ALL SELECT 'pa_request', (SELECT count(*) FROM dim_member m WHERE m.member_sk = f.member_sk)
        FROM pa_request f
    UNION ALL SELECT 'audit_event', 0 FROM audit_event
)
SELECT
    table_name,
    join_key,
    join_level,
    count(members) AS row_cnt,
    count(*) FILTER (members > 0) AS matched_cnt,
    coalesce(sum(greatest(members, 1)) FILTER (members IS NOT NULL), 0)::bigint AS enriched_cnt
FROM facts LEFT JOIN matches USING (table_name)
GROUP BY ALL
