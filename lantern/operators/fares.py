"""What a trip should cost, learned from earlier trips: median fares by rate code and distance.

Medians are kept for several groupings, from quarter miles of one rate code to
all trips. A trip takes the finest one that enough learning trips support, so
flat fares, rare rate codes and long distances each get a figure of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Groupings from fine to coarse, each with the learning trips that one of its medians needs.
GROUPINGS = [(("rate_code", "quarter_mile"), 10), (("rate_code", "mile"), 10), (("mile",), 1), ((), 1)]
KEYS = ("rate_code", "quarter_mile", "mile")
FARES_SCHEMA = "grouping int, rate_code int, quarter_mile bigint, mile bigint, n_trips bigint, fare double"


def _with_keys(trips: DataFrame) -> DataFrame:
    return trips.withColumns({"rate_code": F.col("RatecodeID"), "quarter_mile": F.floor(4 * F.col("trip_distance")), "mile": F.floor("trip_distance")})


def learn_fares(trips: DataFrame) -> DataFrame:
    """Median fare per group of every grouping, with the number of its trips; trips without a fare teach nothing.

    Trips of unknown distance or rate code form groups of their own. Medians come
    from sketches of fixed size, merged after a partial aggregate, so a group may
    hold any share of the trips.
    """
    paid = _with_keys(trips).where(F.col("fare_amount").isNotNull() & ~F.isnan("fare_amount"))
    median = F.percentile_approx("fare_amount", 0.5, 10_000).cast("double").alias("fare")
    found = [
        paid.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_trips"), median).where(F.col("n_trips") >= least)
        .select(F.lit(i).alias("grouping"), *[F.col(k) if k in keys else F.lit(None).alias(k) for k in KEYS], "n_trips", "fare")
        for i, (keys, least) in enumerate(GROUPINGS)
    ]
    learned = found[0]
    for more in found[1:]:
        learned = learned.unionByName(more)
    return learned


def estimate_fares(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Trips with ``estimated_fare``, looked up in the finest grouping that knows them; NULL only if nothing was learned.

    A trip's own amounts of money are not looked at.
    """
    out, estimates = _with_keys(trips), []
    for i, (keys, _) in enumerate(GROUPINGS):
        known = fares.where(F.col("grouping") == i)
        if not keys:
            whole = known.first()
            estimates.append(F.lit(whole.fare if whole else None).cast("double"))
            continue
        known = known.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("fare").alias(f"_fare_{i}"))
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        out = out.join(known, same, "left").drop(*[f"_{k}" for k in keys])
        estimates.append(F.col(f"_fare_{i}"))
    return out.select(*trips.columns, F.coalesce(*estimates).alias("estimated_fare"))
