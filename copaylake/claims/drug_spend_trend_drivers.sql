WITH drugs AS (
    SELECT
        plan_type, ndc, date_trunc('quarter', fill_date_utc AT TIME ZONE 'UTC')::date AS quarter_start,
        sum(paid_amount + member_oop_amount) AS cost, sum(days_supply) AS supplied
    FROM $standing_claims LEFT JOIN dim_plan USING (plan_sk)
    WHERE ndc IS NOT NULL AND fill_date_utc IS NOT NULL AND days_supply BETWEEN 1 AND 365
        AND paid_amount + member_oop_amount > 0
    GROUP BY ALL
), quarters AS (
    SELECT
        n.plan_type, n.quarter_start, sum(n.cost) AS cost, sum(n.supplied) AS supplied,
        sum(n.cost) FILTER (o.ndc IS NOT NULL) / sum(n.supplied * o.cost / o.supplied) AS prices
    FROM drugs n
    LEFT JOIN drugs o ON o.plan_type IS NOT DISTINCT FROM n.plan_type AND o.ndc = n.ndc
        AND o.quarter_start + INTERVAL 3 MONTHS = n.quarter_start
    GROUP BY ALL
)
SELECT
    n.plan_type, n.quarter_start, round(n.cost, 2) AS total_cost, n.supplied::bigint AS supply_days,
    n.cost / o.cost AS cost_index, n.supplied / o.supplied AS use_index, n.prices AS price_index,
    cost_index / (use_index * price_index) AS mix_index
FROM quarters n
LEFT JOIN quarters o ON o.plan_type IS NOT DISTINCT FROM n.plan_type
    AND o.quarter_start + INTERVAL 3 MONTHS = n.quarter_start
