WITH
fills AS (
    SELECT *, date_trunc('month', fill_date_utc AT TIME ZONE 'UTC')::date AS month_start
    FROM $standing_claims
    WHERE fill_date_utc IS NOT NULL
),
enrolled AS (
    SELECT month_start, segment, member_sk
    FROM (SELECT DISTINCT month_start FROM fills)
    JOIN dim_member
        ON greatest(enrollment_start_date, month_start) <= least(enrollment_end_date, last_day(month_start))
)
SELECT
    month_start,
    segment,
    count(DISTINCT member_sk) AS member_cnt,
    count(claim_id) AS claim_cnt,
    coalesce(sum(paid_amount), 0) / member_cnt AS paid_per_member,
    coalesce(sum(member_oop_amount), 0) / member_cnt AS oop_per_member
FROM enrolled LEFT JOIN fills USING (month_start, member_sk)
GROUP BY month_start, segment
