WITH checked AS (
    SELECT transaction_id, ts_request_utc, ndc, quantity, days_supply, list_filter([
        if(trim(transaction_id, ' ') <> '', NULL, 'no_transaction'),
        if(
            try_cast(ts_request_utc AS timestamptz) IS NOT NULL AND regexp_full_match(
                ts_request_utc,
                '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?'
            ),
            NULL, 'bad_time'
        ),
        if(regexp_full_match(ndc, '[0-9]{5}-[0-9]{4}-[0-9]{2}'), NULL, 'bad_ndc'),
        if(quantity > 0, NULL, 'bad_quantity'),
        if(days_supply > 0, NULL, 'bad_days_supply')
    ], lambda reason: reason IS NOT NULL) AS reasons
    FROM fact_benefit_request
)
SELECT * FROM checked WHERE len(reasons) > 0
