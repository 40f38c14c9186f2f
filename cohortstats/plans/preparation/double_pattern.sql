'[\s\v]*(NaN|[+-]?(Inf|Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?))[\s\v]*'
