-- P(F >= f) at d1 and d2 degrees of freedom, from the power series of the incomplete beta function.
CASE
    WHEN f = 0 THEN 1
    WHEN f * d1 > d2 THEN list_sum([
        exp(lgamma((d1 + d2) / 2 + k) - lgamma(d1 / 2) - lgamma(d2 / 2 + 1 + k)
            + (d2 / 2 + k) * ln(d2 / (f * d1 + d2)) + d1 / 2 * ln(f * d1 / (f * d1 + d2)))
        FOR k IN range(200)
    ])
    WHEN f * d1 > 600 THEN 0
    WHEN f > 0 THEN greatest(0, 1 - list_sum([
        exp(lgamma((d1 + d2) / 2 + k) - lgamma(d2 / 2) - lgamma(d1 / 2 + 1 + k)
            + (d1 / 2 + k) * ln(f * d1 / (f * d1 + d2)) + d2 / 2 * ln(d2 / (f * d1 + d2)))
        FOR k IN range(1000)
    ]))
END
