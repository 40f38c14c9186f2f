-- One row per order line and finite amount "x", with the outcome "y". Each amount has at least one row.
SELECT variable, x, IF(l_linestatus = 'F', 1, 0) AS y
FROM unnest(['l_quantity', 'l_extendedprice', 'l_discount', 'l_tax']) AS variables(variable)
LEFT JOIN (
    FROM (UNPIVOT lineitem ON l_quantity, l_extendedprice, l_discount, l_tax INTO NAME variable VALUE x)
    WHERE isfinite(x)
) USING (variable)
