SELECT q.*, m.* EXCLUDE (plan_id)
FROM fact_price_quote q
LEFT JOIN $silver_member m ON m.plan_id = q.plan_id
