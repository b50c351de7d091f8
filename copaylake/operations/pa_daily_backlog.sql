WITH
cases AS (
    SELECT
        (min(request_timestamp_utc) AT TIME ZONE 'UTC')::date AS opened,
        (min(decision_timestamp_utc) AT TIME ZONE 'UTC')::date AS decided,
        if(decided < opened, opened, decided) AS closed
    FROM pa_request
    GROUP BY pa_request_id
    HAVING opened IS NOT NULL
),
days AS (
    SELECT unnest(generate_series(min(opened), greatest(max(opened), max(closed)), INTERVAL 1 DAY))::date AS day
    FROM cases
)
SELECT
    day AS backlog_date,
    count(*) FILTER (opened = day) AS opened_cnt,
    count(*) FILTER (closed = day) AS closed_cnt,
    count(*) FILTER (closed IS NULL OR closed > day) AS open_cnt
FROM days JOIN cases ON opened <= day
GROUP BY ALL
