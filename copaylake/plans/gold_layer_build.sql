WITH totals (table_name, row_cnt, column_names, sums) AS (
    SELECT 'avg_oop_by_plan_type', count(*),
        ['avg_price_quote', 'high_cost_txn_cnt', 'txn_cnt'],
        [sum(avg_price_quote), sum(high_cost_txn_cnt), sum(txn_cnt)]
    FROM $avg_oop_by_plan_type
    UNION ALL
    SELECT 'alt_savings_detail', count(*),
        ['requested_price', 'alt_price_quote', 'potential_savings'],
        [sum(requested_price), sum(alt_price_quote), sum(potential_savings)]
    FROM $alt_savings_detail
    UNION ALL
    SELECT 'alt_savings_summary', count(*),
        ['avg_requested_price', 'avg_alt_price', 'avg_potential_savings', 'positive_savings_cases', 'txn_cnt'],
        [
            sum(avg_requested_price), sum(avg_alt_price), sum(avg_potential_savings),
            sum(positive_savings_cases), sum(txn_cnt)
        ]
    FROM $alt_savings_summary
    UNION ALL
    SELECT 'prior_auth_rates_by_plan_type', count(*),
        ['pa_required_cnt', 'txn_cnt'],
        [sum(pa_required_cnt), sum(txn_cnt)]
    FROM $prior_auth_rates_by_plan_type
)
SELECT table_name, unnest(column_names) AS column_name, row_cnt, unnest(sums)::double AS total FROM totals
