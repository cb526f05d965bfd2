"""Checks and views over the served monthly summary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lantern.operators.rules import Rule, combine_metrics
from lantern.operators.trips import decode_sentinel
from lantern.sources.tables import SUMMARY_KEYS

DOMAIN_COUNTS = [
    "month_out_of_range",
    "negative_trips",
    "avg_out_of_range",
    "pax_null",
    "pax_fractional",
    "pax_below_minus_one",
]


def domain_rules() -> list[Rule]:
    """The six domain rules of summary rows; a NULL value passes every rule but ``pax_null``."""
    month, avg, pax = (F.col(c) for c in ("month", "avg_total_amount", "passenger_count"))
    broken = [(month < 1) | (month > 12), F.col("n_trips") < 0, (avg < 0) | (avg > 1000), pax.isNull(), pax % 1 != 0, pax < -1]
    return [Rule(name, "validity", violation) for name, violation in zip(DOMAIN_COUNTS, broken)]


def check_summary_domain(summary: DataFrame) -> DataFrame:
    """Six domain-rule counts in one row."""
    return summary.agg(*[F.count_if(rule.violation).alias(rule.name) for rule in domain_rules()])


def repair(summary: DataFrame, keys: Sequence[str] = SUMMARY_KEYS) -> DataFrame:
    """Every distinct summary row with its number of ``copies`` and the ``reasons`` to set it aside, if any.

    Reasons are the domain rules that the row breaks, or ``conflicting_values``
    where sound rows serve a key with different values: nothing tells which of
    them is right. Rows without a reason make up the repaired summary.
    """
    reasons = F.array_compact(F.array(*[F.when(rule.violation, F.lit(rule.name)) for rule in domain_rules()]))
    rows = summary.groupBy(*summary.columns).agg(F.count(F.lit(1)).alias("copies")).withColumn("reasons", reasons)
    sound = F.size("reasons") == 0
    served = F.count_if(sound).over(Window.partitionBy(*keys))
    return rows.withColumn("reasons", F.when(sound & (served > 1), F.array(F.lit("conflicting_values"))).otherwise(F.col("reasons")))


def check_duplicate_keys(df: DataFrame, keys: Sequence[str] = SUMMARY_KEYS) -> DataFrame:
    """``surplus_rows`` (sum of n - 1) and ``repeated_keys`` over keys held by more than one row.

    NULL key parts group together, as in any grouping.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return per_key.agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("surplus_rows"),
        F.count(F.lit(1)).alias("repeated_keys"),
    )


def summary_violations(summary: DataFrame) -> DataFrame:
    """One ``violations_total``: the six domain counts plus surplus duplicate-key rows.

    Both inputs are one-row aggregates, placed side by side with a cross join.
    """
    domain = check_summary_domain(summary)
    dups = check_duplicate_keys(summary).select("surplus_rows")
    total = sum((F.col(c) for c in DOMAIN_COUNTS), F.col("surplus_rows"))
    return combine_metrics(domain, dups).select(total.cast("long").alias("violations_total"))


def monthly_trips(summary: DataFrame) -> DataFrame:
    """Trips per (year, month) re-aggregated from the summary, with a ``YYYY-MM`` label."""
    return (
        summary.groupBy("year", "month")
        .agg(F.sum("n_trips").cast("long").alias("trips"))
        .select(
            "year",
            "month",
            F.concat(F.col("year").cast("string"), F.lit("-"), F.lpad(F.col("month").cast("string"), 2, "0")).alias("ym"),
            "trips",
        )
        .orderBy("year", "month")
    )


def serving_view(summary: DataFrame) -> DataFrame:
    """The summary with the -1 unknown-passenger sentinel turned back into NULL."""
    return summary.select(
        "year",
        "month",
        decode_sentinel(F.col("passenger_count")).cast("decimal(10,2)").alias("passenger_count"),
        "avg_total_amount",
        "n_trips",
    )


def reconcile(fresh: DataFrame, served: DataFrame) -> DataFrame:
    """Compare a fresh summary with the served one, one row per key on either side.

    ``state`` is ``new`` (not served), ``stale`` (no fresh row), ``same`` (served
    once with equal figures) or ``changed``. Served figures are shown only for
    keys served once, as repeated keys have no single one.
    """
    keys = ["year", "month", "passenger_count"]
    held = served.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("served_rows"), F.max("avg_total_amount").alias("served_avg"), F.max("n_trips").alias("served_trips"))
    f, s = fresh.withColumn("known", F.lit(True)).alias("f"), held.alias("s")
    on = [F.col(f"f.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
    once, rows = F.col("served_rows") == 1, F.coalesce("served_rows", F.lit(0))
    equal = once & F.col("avg_total_amount").eqNullSafe(F.col("served_avg")) & F.col("f.n_trips").eqNullSafe(F.col("served_trips"))
    state = F.when(rows == 0, "new").when(F.col("known").isNull(), "stale").when(equal, "same").otherwise("changed")
    return f.join(s, on, "full").select(
        *[F.coalesce(f"f.{k}", f"s.{k}").alias(k) for k in keys], state.alias("state"), rows.alias("served_rows"),
        F.col("avg_total_amount").alias("fresh_avg"), F.when(once, F.col("served_avg")).alias("served_avg"),
        F.col("f.n_trips").alias("fresh_trips"), F.when(once, F.col("served_trips")).alias("served_trips"))
