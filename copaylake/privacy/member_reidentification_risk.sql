WITH groups AS (
    SELECT
        known,
        [
            gender, age_band, region_code, segment, coverage_type, is_active, plan_id,
            enrollment_start_date::text, enrollment_end_date::text, risk_score::text
        ][:known] AS alike,
        count(DISTINCT person_sk) AS size,
        count(*) AS enrolments
    FROM (SELECT *, unnest(range(1, 11)) AS known FROM dim_member JOIN $member_identity_resolution USING (member_sk))
    GROUP BY ALL
)
SELECT
    array_to_string([
        'gender', 'age_band', 'region_code', 'segment', 'coverage_type', 'is_active', 'plan_id',
        'enrollment_start_date', 'enrollment_end_date', 'risk_score'
    ][:known], ', ') AS known_attributes,
    count(*) AS group_cnt,
    min(size) AS smallest_group,
    sum(enrolments)::bigint AS row_cnt,
    sum(if(size = 1, enrolments, 0))::bigint AS unique_cnt,
    sum(if(size < 11, enrolments, 0))::bigint AS exposed_cnt,
    exposed_cnt / row_cnt AS exposed_share
FROM groups
GROUP BY known
