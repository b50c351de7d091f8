SELECT c.*, m.gender, m.age_band, m.segment, m.risk_score, m.region_code, p.plan_id, p.plan_type, p.metal_tier
FROM fact_claim c
LEFT JOIN dim_member m ON m.member_sk = c.member_sk
LEFT JOIN dim_plan p ON p.plan_sk = c.plan_sk
