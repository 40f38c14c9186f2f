-- P(X >= chi2) at dof degrees of freedom, from the power series of the incomplete gamma function.
CASE
    WHEN chi2 = 0 THEN 1
    WHEN chi2 > 2 * dof + 200 THEN 0
    WHEN chi2 > 0 THEN greatest(0, 1 - list_sum([
        exp((dof / 2 + k) * ln(chi2 / 2) - chi2 / 2 - lgamma(dof / 2 + k + 1)) FOR k IN range(dof + 500)
    ]))
END
