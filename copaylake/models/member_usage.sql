SELECT
    member_sk,
    count(*) AS claim_cnt,
    round(coalesce(sum(paid_amount), 0), 2) AS paid_total,
    round(coalesce(sum(member_oop_amount), 0), 2) AS oop_total
FROM $standing_claims
WHERE member_sk IS NOT NULL
GROUP BY ALL
