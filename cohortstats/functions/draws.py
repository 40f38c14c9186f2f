"""Deterministic, hash-based pseudorandom numbers.

Unlike ``rand``, the values depend only on their keys, so they are reproducible across task retries
and reruns regardless of partitioning or row order.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, lit, log, shiftrightunsigned, sqrt, xxhash64


def uniform_draw(*keys: Column) -> Column:
    """Return a uniform sample from the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(2**52)


def normal_draw(*keys: Column) -> Column:
    """Return a standard normal sample using the Box-Muller transform."""
    radius = sqrt(-2 * log(uniform_draw(*keys, lit(0))))
    return radius * cos(2 * math.pi * uniform_draw(*keys, lit(1)))
