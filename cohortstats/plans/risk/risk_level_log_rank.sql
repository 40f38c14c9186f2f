WITH people AS (
    SELECT level, risk_level = level AS own, event, followed // 86400000000 AS day
    FROM (${followed_patients})
    JOIN unnest(['Medium', 'High']) AS levels(level) ON risk_level IN ('Low', level)
), risk_sets AS (
    SELECT
        level, count(*) AS n, count(*) FILTER (own) AS n1,
        count(*) FILTER (event AND day = today) AS d, count(*) FILTER (own AND event AND day = today) AS d1
    FROM (SELECT DISTINCT level, day AS today FROM people) JOIN people USING (level)
    WHERE day >= today
    GROUP BY level, today
), sums AS (
    SELECT
        level, sum(d1)::BIGINT AS o, sum(d * n1 / n) AS e,
        nullif(sum(d * (n - d) / n * n1 * (n - n1) / n / nullif(n - 1, 0)), 0) AS v, (o - e) ** 2 / v AS chi2, 1 AS dof
    FROM risk_sets
    GROUP BY level
)
SELECT
    level AS risk_level, o AS event_count, e AS expected_count, exp((o - e) / v) AS hazard_ratio,
    chi2 AS chi2_statistic, ${chi_square_tail} AS p_value
FROM sums
