WITH days AS (
    SELECT
        member_sk, ndc, fill_date_utc::date AS fill_date, sum(days_supply)::bigint AS days_supply,
        round(coalesce(sum(paid_amount), 0), 2) AS paid_amount
    FROM $standing_claims
    WHERE days_supply BETWEEN 1 AND 365 AND fill_date_utc IS NOT NULL
    GROUP BY ALL
)
SELECT
    refill.member_sk,
    refill.ndc,
    refill.fill_date,
    earlier.fill_date AS previous_fill_date,
    earlier.days_supply AS previous_days_supply,
    earlier.days_supply - (refill.fill_date - earlier.fill_date) AS days_left,
    refill.paid_amount
FROM days AS refill
ASOF JOIN days AS earlier
    ON refill.member_sk = earlier.member_sk AND refill.ndc = earlier.ndc AND refill.fill_date > earlier.fill_date
WHERE 4 * (refill.fill_date - earlier.fill_date) < 3 * earlier.days_supply
