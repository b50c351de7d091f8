SELECT
    'ALL' AS _all,
    count(DISTINCT transaction_id) AS total_txn,
    count(*) FILTER (is_cheaper_generic_switch) AS generic_switches,
    generic_switches / nullif(total_txn, 0) AS generic_switch_rate
FROM $generic_switch_flags
HAVING count(*) > 0
