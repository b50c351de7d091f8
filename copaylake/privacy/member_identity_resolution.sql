WITH RECURSIVE
clues AS (
    SELECT member_sk, kind, lower(trim(value, ' ')) AS value
    FROM dim_member UNPIVOT (value FOR kind IN (member_id, ssn, email))
),
links AS (
    SELECT DISTINCT a.member_sk AS one, b.member_sk AS other
    FROM clues a JOIN clues b USING (kind, value)
    WHERE value <> ''
),
reach (member_sk, other) AS (
    SELECT member_sk, member_sk FROM dim_member
    UNION
    SELECT r.member_sk, l.other FROM reach r JOIN links l ON l.one = r.other
)
SELECT member_sk, min(other) AS person_sk, count(*) AS enrolment_cnt FROM reach GROUP BY ALL
