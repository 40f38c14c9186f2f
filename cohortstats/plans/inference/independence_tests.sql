-- The chi-square test of each table in the relation "pairs".
WITH cells AS (${crossed_cells}),
shapes AS (
    SELECT
        *,
        count(DISTINCT a) OVER (PARTITION BY part, variable) AS height,
        count(DISTINCT b) OVER (PARTITION BY part, variable) AS width
    FROM cells
), statistics AS (
    SELECT
        part, variable, n, (height - 1) * (width - 1) AS dof, least(height, width) - 1 AS rank,
        min(expected) AS min_expected,
        sum(greatest(abs(observed - expected) - IF(height = 2 AND width = 2, 0.5, 0), 0) ** 2 / expected) AS chi2
    FROM shapes
    GROUP BY ALL
)
SELECT *, ${chi_square_tail} AS p, IF(dof = 0, 0, sqrt(chi2 / n / rank)) AS v FROM statistics
