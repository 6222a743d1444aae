"""Vector and map expressions on ``array<double>`` and ``map`` columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(_INF))


def all_finite(v: Column) -> Column:
    """True when every element is non-null and finite (true for an empty array)."""
    return F.forall(v, _finite)


def l2_norm(v: Column) -> Column:
    return F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x))


def vector_healthy(v: Column, norm_factor: float = 10.0) -> Column:
    """Non-null, non-empty, finite, and Euclidean norm strictly below factor * length."""
    n = F.size(v)
    return (v.isNotNull() & (n > 0) & all_finite(v)
            & (l2_norm(v) < F.lit(norm_factor) * n)).alias("healthy")


def argmax_position(v: Column) -> Column:
    """0-based position of the largest value; the first one wins a tie."""
    return (F.array_position(v, F.array_max(v)) - 1).cast("int")


def divide_maps(numerator: Column, denominator: Column, eps: float = 1e-10) -> Column:
    """For keys in both maps: numerator[k] / (denominator[k] + eps)."""
    shared = F.map_filter(numerator, lambda k, _v: F.map_contains_key(denominator, k))
    return F.transform_values(shared, lambda k, v: v / (F.element_at(denominator, k) + F.lit(eps)))


def _unit_uniform(*parts: Column) -> Column:
    # 53 random bits from a 64-bit hash, mapped into the open interval (0, 1).
    bits = F.pmod(F.xxhash64(*parts), F.lit(2 ** 53))
    return (bits.cast("double") + F.lit(0.5)) / F.lit(float(2 ** 53))


def seeded_normal_vector(key: Column, dims: int = 20, seed: int = 7) -> Column:
    """``dims`` standard-normal values that depend only on (key, position, seed).

    Box-Muller on two hash-derived uniforms, so reruns and other executors agree.
    """
    def normal(i: Column) -> Column:
        u1 = _unit_uniform(key, i, F.lit(seed), F.lit(1))
        u2 = _unit_uniform(key, i, F.lit(seed), F.lit(2))
        return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)

    return F.transform(F.sequence(F.lit(0), F.lit(dims - 1)), normal)
