WITH
rules AS (
    SELECT DISTINCT *, effective_start_date AS starts, coalesce(effective_end_date, DATE '9999-12-31') AS ends
    FROM formulary_rule
    WHERE is_active = 'Y' AND effective_start_date IS NOT NULL
),
cuts AS (SELECT DISTINCT plan_id, ndc, rule_type, unnest([starts, ends + 1]) AS day FROM rules),
periods AS (
    SELECT *, lead(day) OVER in_order - 1 AS until, row_number() OVER in_order AS period_no
    FROM cuts
    WINDOW in_order AS (PARTITION BY plan_id, ndc, rule_type ORDER BY day)
),
governed AS (
    SELECT *
    FROM periods JOIN rules USING (plan_id, ndc, rule_type)
    WHERE day BETWEEN starts AND ends
    QUALIFY row_number() OVER (PARTITION BY plan_id, ndc, rule_type, day ORDER BY starts DESC, rule_id DESC) = 1
),
runs AS (SELECT *, period_no - row_number() OVER (PARTITION BY rule_id ORDER BY day) AS run FROM governed)
SELECT plan_id, ndc, rule_type, min(day) AS valid_from, max(until) AS valid_to, rule_id, tier, max_quantity
FROM runs
GROUP BY plan_id, ndc, rule_type, rule_id, tier, max_quantity, run
