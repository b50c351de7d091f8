SELECT
    p.plan_id,
    m.segment,
    count(*) AS claim_cnt,
    count(DISTINCT c.member_sk) AS member_cnt,
    coalesce(round(sum(member_oop_amount), 2), 0) AS oop_total,
    coalesce(round(sum(paid_amount), 2), 0) AS paid_total,
    avg(member_oop_amount) AS avg_oop
FROM $standing_claims c
LEFT JOIN dim_plan p ON p.plan_sk = c.plan_sk
LEFT JOIN dim_member m ON m.member_sk = c.member_sk
GROUP BY ALL
