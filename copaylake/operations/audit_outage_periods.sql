WITH transactions AS (
    SELECT
        source_system, min(event_timestamp_utc) AS began,
        min(event_timestamp_utc) FILTER (success_flag = 'N') AS broke
    FROM audit_event
    WHERE event_timestamp_utc IS NOT NULL
    GROUP BY source_system, transaction_id, if(transaction_id IS NULL, audit_event_id, NULL)
), slots AS (
    SELECT
        source_system, time_bucket(INTERVAL 10 MINUTES, coalesce(broke, began)) AS slot,
        count(*) AS total, count(broke) AS failed,
        least(sum(count(broke)) OVER own / sum(count(*)) OVER own, 0.125) AS usual
    FROM transactions
    GROUP BY source_system, slot
    WINDOW own AS (PARTITION BY source_system)
), marked AS (
    SELECT *, coalesce(slot > lag(slot) OVER in_order + INTERVAL 30 MINUTES, true) AS opens
    FROM slots
    WHERE 4 * failed >= total
    WINDOW in_order AS (PARTITION BY source_system ORDER BY slot)
), chains AS (
    SELECT source_system, outage_start, max(slot) + INTERVAL 10 MINUTES AS outage_end
    FROM (
        SELECT *, max(if(opens, slot, NULL)) OVER (PARTITION BY source_system ORDER BY slot) AS outage_start
        FROM marked
    )
    GROUP BY ALL
), periods AS (
    SELECT
        c.source_system, outage_start, outage_end,
        sum(total)::bigint AS txn_cnt,
        sum(failed)::bigint AS failed_txn_cnt,
        sum(failed) / sum(total) AS failure_rate,
        max(usual) AS usual_failure_rate
    FROM chains c
    JOIN slots s ON s.source_system IS NOT DISTINCT FROM c.source_system AND slot >= outage_start AND slot < outage_end
    GROUP BY ALL
)
SELECT *
FROM periods
WHERE failed_txn_cnt >= 3 AND failure_rate > usual_failure_rate
    AND failed_txn_cnt * ln(failure_rate / usual_failure_rate)
        + (txn_cnt - failed_txn_cnt) * ln(greatest(1 - failure_rate, 1e-300) / (1 - usual_failure_rate)) >= 14
