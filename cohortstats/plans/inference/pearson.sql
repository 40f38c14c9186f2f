IF(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL)
