WITH days AS (
    SELECT
        risk_level,
        (followed // 86400000000)::INT AS day,
        sum(count(*)) OVER (PARTITION BY risk_level ORDER BY day DESC)::BIGINT AS at_risk,
        count(*) FILTER (event) AS event_count,
        count(*) FILTER (NOT event) AS censored_count
    FROM (${followed_patients})
    GROUP BY risk_level, day
)
SELECT *, product(1 - event_count / at_risk) OVER (PARTITION BY risk_level ORDER BY day) AS survival FROM days
