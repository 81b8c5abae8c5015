"""Deterministic random values derived from a seed and a row key.

Unlike `rand()`, the values are stable across task retries and repartitioning. Different `salt`
strings produce independent values.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from flintmill.functions.columns import ColumnOrName, case_when

_MANTISSA_BITS = 53
_TAIL_PROBABILITY_CUTOFF = 1e-14


def uniform(seed: int, salt: str, *keys: ColumnOrName) -> Column:
    """Sample a double uniformly from [0, 1)."""
    bits = F.xxhash64(F.lit(seed), F.lit(salt), *keys)
    return F.shiftrightunsigned(bits, 64 - _MANTISSA_BITS) / float(2**_MANTISSA_BITS)


def uniform_int(bound: int, seed: int, salt: str, *keys: ColumnOrName) -> Column:
    """Sample an int uniformly from [0, `bound`)."""
    return F.floor(uniform(seed, salt, *keys) * bound).cast("int")


def poisson(mean: float, seed: int, salt: str, *keys: ColumnOrName) -> Column:
    """Sample from a Poisson distribution with a small mean using inverse transform sampling."""
    if not 0 <= mean <= 100:
        raise ValueError(f"mean must lie between 0 and 100, not {mean}")
    probability = math.exp(-mean)
    cdf = [probability]
    while len(cdf) <= mean or probability > _TAIL_PROBABILITY_CUTOFF:
        probability *= mean / len(cdf)
        cdf.append(cdf[-1] + probability)
    sample = uniform(seed, salt, *keys)
    return case_when(
        ((sample < threshold, n) for n, threshold in enumerate(cdf)), len(cdf)
    )
