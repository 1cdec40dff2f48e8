"""Approximate reports stay within their stated error against exact ranks."""

import math

import pytest
from pyspark.sql import functions as F

from gridlens import jobs


@pytest.fixture(scope="module")
def system(spark, sf001):
    return jobs._system(spark, sf001).cache()


def test_price_quantiles_within_rank_error(spark, system):
    got = jobs.rp.approx_price_quantiles(system).collect()
    prices = system.filter(F.col("day_ahead_price").isNotNull()).select("region", "year", "day_ahead_price").collect()
    groups = {}
    for r in prices:
        groups.setdefault((r.region, r.year), []).append(r.day_ahead_price)
    assert len(got) == len(groups)
    for row in got:
        values = sorted(groups[(row.region, row.year)])
        n = len(values)
        assert row.hour_count == n
        for name, p in jobs.rp.PRICE_PERCENTILES.items():
            v = row[name]
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = p * n
            slack = max(1, 0.001 * n)
            assert lo - slack <= target <= hi + slack, (name, lo, hi, target)


def test_residual_load_deciles_consistent_and_balanced(spark, system):
    got = jobs.rp.approx_residual_load_deciles(system).collect()
    rows = system.filter(F.col("day_ahead_price").isNotNull() & F.col("forecasted_residual_load").isNotNull()) \
        .select("region", F.col("forecasted_residual_load").cast("double").alias("x")).collect()
    by_region = {}
    for r in rows:
        by_region.setdefault(r.region, []).append(r.x)
    per_region = {}
    for r in got:
        per_region.setdefault(r.region, {})[r.residual_load_decile] = r
    for region, values in by_region.items():
        n = len(values)
        buckets = per_region[region]
        assert sorted(buckets) == list(range(1, 11))
        assert sum(b.total_hours for b in buckets.values()) == n
        bounds = [buckets[k].upper_bound if k in buckets else None for k in range(1, 10)]
        for k, b in buckets.items():
            lower = max([x for x in bounds[:k - 1] if x is not None], default=-math.inf)
            upper = bounds[k - 1] if k < 10 else math.inf
            assert b.total_hours == sum(1 for x in values if lower < x <= upper)
            ties = sum(1 for x in values if x == upper)
            assert abs(b.total_hours - n / 10) <= 0.02 * n + ties + 1
