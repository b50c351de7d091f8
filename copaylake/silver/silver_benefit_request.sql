SELECT * EXCLUDE (ip_address) REPLACE (
    CASE
        WHEN regexp_full_match(
            ts_request_utc, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?'
        )
        THEN try_cast(ts_request_utc AS timestamptz)
    END AS ts_request_utc
)
FROM fact_benefit_request
