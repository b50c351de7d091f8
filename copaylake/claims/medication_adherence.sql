WITH
fills AS (
    SELECT member_sk, drug_class, (fill_date_utc AT TIME ZONE 'UTC')::date AS fill_day, days_supply
    FROM $standing_claims JOIN $current_drugs USING (ndc)
    WHERE member_sk IS NOT NULL AND drug_class IS NOT NULL AND fill_date_utc IS NOT NULL
        AND days_supply BETWEEN 1 AND 365
),
days AS (SELECT DISTINCT member_sk, drug_class, fill_day + unnest(range(days_supply))::int AS day FROM fills),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY member_sk, drug_class ORDER BY day) - 1 AS gap FROM days)
SELECT
    member_sk,
    drug_class,
    fill_cnt,
    min(day) AS first_day,
    max(day) AS last_day,
    count(*) AS covered_days,
    coalesce(max(gap), 0) AS longest_gap_days,
    count(*) / (max(day) - min(day) + 1) AS covered_share
FROM gaps
JOIN (SELECT member_sk, drug_class, count(*) AS fill_cnt FROM fills GROUP BY ALL) USING (member_sk, drug_class)
GROUP BY member_sk, drug_class, fill_cnt
