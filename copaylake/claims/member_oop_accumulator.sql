WITH
days AS (
    SELECT
        member_sk, plan_sk, (fill_date_utc AT TIME ZONE 'UTC')::date AS fill_date,
        round(sum(coalesce(member_oop_amount, 0)), 2) AS day_oop
    FROM $standing_claims
    WHERE member_sk IS NOT NULL AND plan_sk IS NOT NULL AND fill_date_utc IS NOT NULL
    GROUP BY ALL
),
running AS (
    SELECT
        *,
        round(sum(day_oop) OVER (PARTITION BY member_sk, plan_sk, year(fill_date) ORDER BY fill_date), 2)
            AS ytd_oop
    FROM days
)
SELECT r.*, ytd_oop >= deductible_individual AS deductible_met, ytd_oop >= oop_max_individual AS oop_max_met
FROM running r LEFT JOIN dim_plan p ON p.plan_sk = r.plan_sk
