"""Deterministic pseudorandom values derived by hashing a row key.

Unlike ``F.rand``, these do not depend on partitioning, so they are reproducible across clusters
and task retries. Different ``salt`` values produce independent random streams.
"""

import itertools
import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from riskloom.functions.labels import assign_band


def random_int64(key: Column | str, seed: int, salt: str) -> Column:
    """Return a random 64-bit integer, usable as a sort key to randomize row order."""
    return xxhash64(xxhash64(lit(f"{salt}:{seed}")), key)


def random_index(key: Column | str, seed: int, salt: str, size: int) -> Column:
    """Return a random integer in ``[0, size)``."""
    return pmod(random_int64(key, seed, salt), lit(size)).cast("int")


def uniform(key: Column | str, seed: int, salt: str) -> Column:
    """Sample uniformly from ``[0, 1)``."""
    return shiftrightunsigned(random_int64(key, seed, salt), 11) * 2.0**-53


def standard_normal(key: Column | str, seed: int, salt: str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = sqrt(-2 * log(1 - uniform(key, seed, f"{salt} radius")))
    return radius * cos(math.tau * uniform(key, seed, f"{salt} angle"))


def weighted_choice(
    key: Column | str, seed: int, salt: str, probabilities: Mapping
) -> Column:
    """Sample a value from a mapping of values to their probabilities."""
    values = sorted(probabilities)
    thresholds = list(
        itertools.accumulate(probabilities[value] for value in values[:-1])
    )
    return (
        assign_band(uniform(key, seed, salt), thresholds, values)
        if thresholds
        else lit(values[0])
    )
