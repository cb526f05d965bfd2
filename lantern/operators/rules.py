"""The rule layer shared by batch reports, gates, quarantine and micro-batch summaries.

A rule is ``(name, dimension, violation)`` where ``violation`` is a boolean
Column. A row counts against a rule only when the violation is TRUE, so NULL
passes every range and order rule. Totals add rule hits, not distinct rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lantern.operators.trips import DROPOFF, PICKUP


@dataclass(frozen=True)
class Rule:
    name: str
    dimension: str
    violation: Column

    @property
    def label(self) -> str:
        return f"{self.dimension}.{self.name}"


def time_order_rule(start_col: str = PICKUP, end_col: str = DROPOFF) -> Rule:
    """Accuracy: the start is not before the end (equal times violate)."""
    return Rule("bad_time_order", "accuracy", F.col(start_col) >= F.col(end_col))


def range_rule(name: str, col: str, lo: float, hi: float) -> Rule:
    """Validity: the value is below ``lo`` or above ``hi``; the bounds are valid, NaN is above."""
    c = F.col(col)
    return Rule(name, "validity", (c < F.lit(lo)) | (c > F.lit(hi)))


def null_rule(name: str, col: str) -> Rule:
    """Completeness: the value is NULL."""
    return Rule(name, "completeness", F.col(col).isNull())


def trip_rules() -> list[Rule]:
    """The six batch rules for normalised trips, in report order."""
    return [
        time_order_rule(),
        range_rule("bad_trip_distance", "trip_distance", 0, 300),
        range_rule("bad_fare_amount", "fare_amount", 0, 1000),
        null_rule("missing_pickup_ts", PICKUP),
        null_rule("missing_dropoff_ts", DROPOFF),
        null_rule("missing_pax", "passenger_count"),
    ]


def check_time_order(df: DataFrame, start_col: str = PICKUP, end_col: str = DROPOFF) -> DataFrame:
    """Accuracy count: rows whose start is not before their end."""
    return rule_counts(df, [time_order_rule(start_col, end_col)])


def check_ranges(df: DataFrame, ranges: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """Validity counts: values outside their inclusive ``(lo, hi)`` range, one column per rule."""
    ranges = ranges or {"trip_distance": (0, 300), "fare_amount": (0, 1000)}
    return rule_counts(df, [range_rule(f"bad_{c}", c, lo, hi) for c, (lo, hi) in ranges.items()])


def check_completeness(df: DataFrame, cols: Sequence[str] = (PICKUP, DROPOFF, "passenger_count")) -> DataFrame:
    """Completeness counts: NULL values per column."""
    return rule_counts(df, [null_rule(f"missing_{c}", c) for c in cols])


def combine_metrics(*one_row_frames: DataFrame) -> DataFrame:
    """Place one-row aggregates side by side (a cross join of single rows)."""
    out = one_row_frames[0]
    for frame in one_row_frames[1:]:
        out = out.crossJoin(frame)
    return out


def rule_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row with the hit count of every rule, from a single scan (0 on empty input)."""
    return df.agg(*[F.count_if(r.violation).alias(r.label) for r in rules])


def metrics_to_rows(wide: DataFrame, labels: Sequence[str], total_label: str | None = "violations_total") -> DataFrame:
    """Stack one-row metrics into ordered ``(ord, metric, value BIGINT)`` rows.

    With ``total_label`` a last row holds the sum of the others.
    """
    entries = [
        F.struct(F.lit(i + 1).alias("ord"), F.lit(lab).alias("metric"), F.col(f"`{lab}`").cast("long").alias("value"))
        for i, lab in enumerate(labels)
    ]
    if total_label is not None:
        total = sum((F.col(f"`{lab}`").cast("long") for lab in labels), F.lit(0).cast("long"))
        entries.append(F.struct(F.lit(len(labels) + 1).alias("ord"), F.lit(total_label).alias("metric"),
                                total.alias("value")))
    return wide.select(F.inline(F.array(*entries)))


def quality_report(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rule counts as ordered ``(ord, metric, value)`` rows plus ``violations_total``; one scan."""
    return metrics_to_rows(rule_counts(df, rules), [r.label for r in rules])


def broken_rules(rules: Sequence[Rule]) -> Column:
    """Labels of the rules a row breaks, in order of the rules; empty for a clean row."""
    return F.array_compact(F.array(*[F.when(r.violation, F.lit(r.label)) for r in rules]))


def rule_hits(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Every row once per rule it breaks, with the rule label in ``metric``; one scan, no shuffle."""
    return df.select(F.explode(broken_rules(rules)).alias("metric"), *df.columns)


def gate_verdict(total: DataFrame, threshold: int = 0) -> DataFrame:
    """One row ``(violations_total, threshold, passed)`` from a one-row frame holding ``violations_total``.

    ``passed`` is true exactly when the total is at most the threshold; a
    missing total fails.
    """
    t = F.col("violations_total").cast("long")
    return total.select(
        t.alias("violations_total"),
        F.lit(threshold).cast("long").alias("threshold"),
        F.coalesce(t <= F.lit(threshold), F.lit(False)).alias("passed"),
    )


def quality_gate(report: DataFrame, threshold: int = 0) -> DataFrame:
    """Verdict row of an ``(ord, metric, value)`` report: its ``violations_total`` against ``threshold``."""
    return gate_verdict(report_total(report), threshold)


def report_total(report: DataFrame) -> DataFrame:
    """The ``violations_total`` row of a report as a one-column frame (no row when absent)."""
    return report.where(F.col("metric") == "violations_total").select(F.col("value").alias("violations_total"))
