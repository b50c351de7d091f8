WITH totals (table_name, row_cnt, column_names, sums) AS (
    SELECT 'avg_oop_by_plan', count(*), ['avg_price_quote'], [sum(avg_price_quote)]
    FROM $avg_oop_by_plan
    UNION ALL
    SELECT 'dod_vs_commercial_oop', count(*), ['avg_price_quote'], [sum(avg_price_quote)]
    FROM $dod_vs_commercial_oop
    UNION ALL
    SELECT 'generic_switch_rate_by_plan', count(*),
        ['total_txn', 'generic_switches', 'generic_switch_rate'],
        [sum(total_txn), sum(generic_switches), sum(generic_switch_rate)]
    FROM $generic_switch_rate_by_plan
    HAVING EXISTS (FROM fact_covered_alternative)
)
SELECT table_name, unnest(column_names) AS column_name, row_cnt, unnest(sums)::double AS total FROM totals
