"""Trip warehouse jobs: each takes a session and the folder holding the raw tables.

The raw tables are ``taxi_trips`` (monthly trip files with ``year``/``month``
partition strings) and ``served_summary`` (the monthly summary as currently
served). Jobs that write put their output in a fresh run folder under the
session's shared work folder (see :mod:`lantern.session`).
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lantern.operators import fares, rules, summary, trips
from lantern.session import ensure_utc, run_folder
from lantern.sources import catalog, landing, layout, store
from lantern.sources.tables import (
    RAW_TRIP_SCHEMA,
    SUMMARY_KEYS,
    SUMMARY_SCHEMA,
    read_summary,
    read_trips,
    table_path,
)

log = logging.getLogger(__name__)

YEAR = "2019"


class GateFailed(RuntimeError):
    """A quality gate did not pass; later stages must not run."""


# ---------------------------------------------------------------- trip views


def normalized_trips(spark: SparkSession, root: str) -> DataFrame:
    """Every raw trip with guarded whole-second pickup and dropoff instants."""
    ensure_utc(spark)
    return trips.normalize_trips(read_trips(spark, root))


def monthly_summary(spark: SparkSession, root: str, year: str = YEAR) -> DataFrame:
    """Mean total amount and trip count per partition month and passenger count (NULL as -1)."""
    ensure_utc(spark)
    return trips.monthly_summary(read_trips(spark, root), year)


def avg_total_by_passengers(spark: SparkSession, root: str, year: str = YEAR) -> DataFrame:
    """Mean total amount per raw passenger count, NULL as its own group, in key order."""
    return trips.avg_by_passengers(read_trips(spark, root), year)


def trip_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per landed (year, month) partition, every year included."""
    return trips.row_counts(read_trips(spark, root))


def out_of_month_audit(spark: SparkSession, root: str, year: str = YEAR) -> DataFrame:
    """Per partition month: trips whose normalised pickup or dropoff falls outside that month."""
    ensure_utc(spark)
    return trips.out_of_month_audit(read_trips(spark, root), year)


def trip_out_of_bounds_flags(spark: SparkSession, root: str, year: str = YEAR, month: str = "01") -> DataFrame:
    """One partition's normalised trips with that month's bounds attached and out-of-bounds flags."""
    ensure_utc(spark)
    start, end = trips.month_bounds(year, month)
    norm = trips.normalize_trips(trips.partition_filter(read_trips(spark, root), year, month))
    return trips.flag_out_of_bounds(norm, start, end)


def partition_preview(spark: SparkSession, root: str, year: str = YEAR, month: str = "01", n: int = 10) -> DataFrame:
    """Any ``n`` rows of one partition with normalised times as text."""
    ensure_utc(spark)
    return trips.preview(read_trips(spark, root), year, month, n)


def zone_hourly_demand(spark: SparkSession, root: str, year: str = YEAR, month: str = "01") -> DataFrame:
    """Trips and mean fare per pickup zone and UTC pickup hour of one partition month."""
    ensure_utc(spark)
    return trips.zone_hourly_demand(read_trips(spark, root), year, month)


def route_travel_times(spark: SparkSession, root: str) -> DataFrame:
    """Typical and slow travel times between every pair of zones, over all years."""
    return trips.route_travel_times(normalized_trips(spark, root))


def served_summary_reconciliation(spark: SparkSession, root: str, year: str = YEAR) -> DataFrame:
    """Served summary of one year against one freshly computed from the trips, key by key."""
    served = read_summary(spark, root).where(f"year = {int(year)}")
    return summary.reconcile(monthly_summary(spark, root, year), served)


# ---------------------------------------------------------------- trip quality


def _normalized_year(spark: SparkSession, root: str, year: str) -> DataFrame:
    return trips.normalize_trips(trips.partition_filter(read_trips(spark, root), year))


def trip_quality_report(spark: SparkSession, root: str, year: str = YEAR) -> DataFrame:
    """Six labelled rule counts for one year of normalised trips plus their total."""
    ensure_utc(spark)
    return rules.quality_report(_normalized_year(spark, root, year), rules.trip_rules())


def trip_rule_hits(spark: SparkSession, root: str, year: str = YEAR) -> DataFrame:
    """Every trip row once per quality rule it breaks, labelled."""
    ensure_utc(spark)
    return rules.rule_hits(_normalized_year(spark, root, year), rules.trip_rules())


def _evaluate_gate(spark: SparkSession, total: Callable[[], DataFrame], threshold: int) -> dict:
    """Run one gate; an error or a missing total fails it with a NULL total."""
    try:
        row = total().first()
        value = None if row is None else row["violations_total"]
    except Exception:  # a gate that cannot be computed must not pass
        log.exception("quality gate query failed")
        value = None
    passed = value is not None and value <= threshold
    return {"violations_total": value, "threshold": threshold, "passed": passed}


def _verdict_frame(spark: SparkSession, verdict: dict) -> DataFrame:
    return spark.createDataFrame(
        [(verdict["violations_total"], verdict["threshold"], verdict["passed"])],
        "violations_total bigint, threshold bigint, passed boolean",
    )


def _record(df: DataFrame, folder: str) -> DataFrame:
    df.write.mode("overwrite").json(folder)
    return df


def source_quality_gate(spark: SparkSession, root: str, year: str = YEAR, threshold: int = 0,
                        raise_on_failure: bool = False) -> DataFrame:
    """Verdict of the trip quality report against ``threshold``; recorded before any failure is raised."""
    ensure_utc(spark)
    verdict = _evaluate_gate(
        spark, lambda: rules.report_total(trip_quality_report(spark, root, year)), threshold
    )
    frame = _record(_verdict_frame(spark, verdict), run_folder(spark, "source_gate"))
    if raise_on_failure and not verdict["passed"]:
        raise GateFailed(f"source gate failed: {verdict}")
    return frame


# ---------------------------------------------------------------- served summary


def summary_domain_check(spark: SparkSession, root: str) -> DataFrame:
    """Six domain-rule violation counts over the served summary."""
    return summary.check_summary_domain(read_summary(spark, root))


def summary_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Surplus rows and repeated keys over (year, month, passenger_count)."""
    return summary.check_duplicate_keys(read_summary(spark, root))


def summary_violations(spark: SparkSession, root: str) -> DataFrame:
    """One violations total for the served summary."""
    return summary.summary_violations(read_summary(spark, root))


def monthly_trip_totals(spark: SparkSession, root: str) -> DataFrame:
    """Trips per month re-aggregated from the served summary."""
    return summary.monthly_trips(read_summary(spark, root))


def summary_serving_view(spark: SparkSession, root: str) -> DataFrame:
    """The served summary with the -1 passenger sentinel turned back into NULL."""
    return summary.serving_view(read_summary(spark, root))


def target_quality_gate(spark: SparkSession, root: str, threshold: int = 0,
                        raise_on_failure: bool = False) -> DataFrame:
    """Verdict of the served summary's violation total against ``threshold``."""
    verdict = _evaluate_gate(spark, lambda: summary_violations(spark, root), threshold)
    frame = _record(_verdict_frame(spark, verdict), run_folder(spark, "target_gate"))
    if raise_on_failure and not verdict["passed"]:
        raise GateFailed(f"target gate failed: {verdict}")
    return frame


def _served_target(spark: SparkSession, root: str, target: str) -> str:
    """The upsert target, partitioned by year; where it is absent it starts as the served summary."""
    if not store.path_exists(spark, target):
        read_summary(spark, root).write.partitionBy("year").parquet(target)
    return target


def summary_upsert(spark: SparkSession, root: str, year: str = YEAR, target: str | None = None) -> DataFrame:
    """Upsert one year's monthly summary by key into ``target``, a copy of the served summary by default; returns it."""
    ensure_utc(spark)
    folder = run_folder(spark, "summary_upsert")
    target = _served_target(spark, root, target or f"{folder}/served_summary")
    updates = trips.monthly_summary(read_trips(spark, root), year)
    return store.upsert(spark, updates, target, SUMMARY_KEYS, SUMMARY_SCHEMA, "year", f"{folder}/staging")


def gated_summary_load(spark: SparkSession, root: str, year: str = YEAR, threshold: int = 0,
                       raise_on_failure: bool = False, target: str | None = None) -> DataFrame:
    """Source gate, summary upsert into ``target``, target gate, in order; one status row per stage.

    A failed stage skips every later one and nothing more is written. The
    target gate runs after the write and does not undo it.
    """
    ensure_utc(spark)
    folder = run_folder(spark, "gated_load")
    stages: list[tuple[int, str, str, int | None]] = []
    src = _evaluate_gate(spark, lambda: rules.report_total(trip_quality_report(spark, root, year)), threshold)
    stages.append((1, "source_gate", "passed" if src["passed"] else "failed", src["violations_total"]))
    if src["passed"]:
        target = _served_target(spark, root, target or f"{folder}/served_summary")
        updates = trips.monthly_summary(read_trips(spark, root), year).persist()  # counted, then merged
        n_updates = updates.count()
        store.upsert(spark, updates, target, SUMMARY_KEYS, SUMMARY_SCHEMA, "year", f"{folder}/staging")
        updates.unpersist()
        stages.append((2, "load", "done", n_updates))
        tgt = _evaluate_gate(
            spark, lambda: summary.summary_violations(store.read_partitioned(spark, target, SUMMARY_SCHEMA)),
            threshold,
        )
        stages.append((3, "target_gate", "passed" if tgt["passed"] else "failed", tgt["violations_total"]))
    else:
        stages += [(2, "load", "skipped", None), (3, "target_gate", "skipped", None)]
    result = spark.createDataFrame(stages, "ord int, stage string, status string, value bigint")
    _record(result, f"{folder}/status")
    failed = [s for s in stages if s[2] == "failed"]
    if raise_on_failure and failed:
        raise GateFailed(f"{failed[0][1]} failed with {failed[0][3]} violations")
    return result


def clean_trip_load(spark: SparkSession, root: str, year: str = YEAR, target: str | None = None) -> DataFrame:
    """Quarantine the trips that break a rule, and merge the summary of the clean ones into ``target``.

    Quarantined trips are written once each with all rules they break. The
    source gate checks the clean trips before anything reaches the target (a
    fresh one by default); the target gate's verdict is recorded after the write.
    """
    ensure_utc(spark)
    folder = run_folder(spark, "clean_load")
    target = target or f"{folder}/summary"
    checked = _normalized_year(spark, root, year).withColumn("broken_rules", rules.broken_rules(rules.trip_rules()))
    checked.where("size(broken_rules) > 0").write.parquet(f"{folder}/quarantine")
    clean = checked.where("size(broken_rules) = 0")
    source = _evaluate_gate(spark, lambda: rules.report_total(rules.quality_report(clean, rules.trip_rules())), 0)
    _record(_verdict_frame(spark, source), f"{folder}/source_gate")
    if not source["passed"]:
        raise GateFailed(f"source gate failed: {source}")
    merged = store.upsert(spark, trips.monthly_summary(clean, year), target, SUMMARY_KEYS, SUMMARY_SCHEMA, "year", f"{folder}/staging")
    _record(_verdict_frame(spark, _evaluate_gate(spark, lambda: summary.summary_violations(merged), 0)), f"{folder}/target_gate")
    return merged


# ---------------------------------------------------------------- landing and layout


def trip_month_landing(spark: SparkSession, root: str, year: str = YEAR,
                       months: Sequence[str] = landing.ALL_MONTHS) -> DataFrame:
    """Land the supplied months of one year under year=/month= folders and read them back."""
    dst = f"{run_folder(spark, 'trip_landing')}/trips"
    landing.partitioned_ingest(read_trips(spark, root), dst, year, months)
    return landing.read_landed(spark, dst, year, months)


def monthly_delivery_load(spark: SparkSession, root: str, year: str = YEAR, landed: str | None = None,
                          target: str | None = None) -> DataFrame:
    """Load one year's trips month by month into a landed table and a summary table; one row per delivery.

    Each month replaces its own earlier copy in ``landed`` and is merged by key
    into ``target``, so delivering a month again changes neither. Absent tables
    are made: the landed one empty, the summary as the served summary.
    """
    ensure_utc(spark)
    folder = run_folder(spark, "monthly_delivery")
    landed = landed or f"{folder}/trips"
    target = _served_target(spark, root, target or f"{folder}/served_summary")
    raw = trips.partition_filter(read_trips(spark, root), year)
    delivered = [r["month"] for r in trips.row_counts(raw).collect() if r["month"] in landing.ALL_MONTHS]
    report = []
    for month in delivered:
        landing.partitioned_ingest(raw, landed, year, [month])
        rows = landing.read_landed(spark, landed, year, [month])
        updates = trips.monthly_summary(rows, year).persist()
        held = store.read_partitioned(spark, target, SUMMARY_SCHEMA).select(*SUMMARY_KEYS)
        replaced = updates.join(held, list(SUMMARY_KEYS), "left_semi").count()
        report.append((year, month, rows.count(), updates.count() - replaced, replaced))
        store.upsert(spark, updates, target, SUMMARY_KEYS, SUMMARY_SCHEMA, "year", f"{folder}/staging")
        updates.unpersist()
    return spark.createDataFrame(report, "year string, month string, landed_rows bigint, inserted_keys bigint, replaced_keys bigint")


def trip_table_declare(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Land every partition, declare the typed partitioned table over it, register and list partitions.

    A ``table`` that is already declared keeps its folder: the trips are landed
    there, each partition replacing its earlier copy.
    """
    folder = run_folder(spark, "trip_table")
    name = table or f"taxi_trips_{folder.rsplit('-', 1)[-1]}"
    dst = catalog.table_folder(spark, name) or f"{folder}/trips"
    landing.land_all(read_trips(spark, root), dst)
    catalog.external_table(spark, name, dst, RAW_TRIP_SCHEMA, ["year", "month"])
    return catalog.recover_partitions(spark, name, ["year", "month"])


def partition_inventory(spark: SparkSession, root: str, year: str = YEAR,
                        expected: Sequence[str] = landing.ALL_MONTHS) -> DataFrame:
    """Files and bytes per expected landed month of ``year``, flagging months with no data file."""
    dst = f"{run_folder(spark, 'trip_inventory')}/trips"
    landing.partitioned_ingest(read_trips(spark, root), dst, year, expected)
    return landing.partition_inventory(spark, dst, year, expected)


def trip_clustered_layout(spark: SparkSession, root: str, year: str = YEAR, n_files: int | None = None) -> DataFrame:
    """Rewrite one year of normalised trips clustered by pickup zone and pickup time; read it back."""
    ensure_utc(spark)
    dst = f"{run_folder(spark, 'trip_layout')}/trips"
    norm = _normalized_year(spark, root, year)
    n = n_files or layout.files_for(spark, table_path(root, "taxi_trips"))
    layout.clustered_write(norm, dst, ["PULocationID", trips.PICKUP], n)
    return spark.read.schema(norm.schema).parquet(dst)


def trips_under_way(spark: SparkSession, root: str) -> DataFrame:
    """Peak number of trips under way in every UTC hour."""
    return trips.trips_under_way(normalized_trips(spark, root))


def served_summary_repair(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Repair the served summary, keep what is set aside with its reasons, and return the repaired summary.

    Writes ``summary`` and ``set_aside`` below ``target``, a folder of this run by
    default; the run fails if the repaired summary doesn't pass the target gate.
    """
    folder = target or run_folder(spark, "summary_repair")
    summary.repair(read_summary(spark, root)).write.parquet(f"{folder}/judged")
    judged = spark.read.parquet(f"{folder}/judged")
    columns = [f.name for f in SUMMARY_SCHEMA.fields]
    copies = F.explode(F.sequence(F.lit(1), "copies")).alias("copy")
    judged.where("size(reasons) > 0").select(*columns, "reasons", copies).write.parquet(f"{folder}/set_aside")
    judged.where("size(reasons) = 0").select(*columns).write.parquet(f"{folder}/summary")
    repaired = spark.read.schema(SUMMARY_SCHEMA).parquet(f"{folder}/summary")
    verdict = _evaluate_gate(spark, lambda: summary.summary_violations(repaired), 0)
    if not verdict["passed"]:
        raise GateFailed(f"target gate failed on the repaired summary: {verdict}")
    return repaired


def trip_fare_estimates(spark: SparkSession, root: str, year: str = YEAR, month: str = "12", learned: str | None = None) -> DataFrame:
    """Every clean trip of a month with its fare and the fare to expect, learned from the clean trips of the year's earlier months.

    What was learned is kept in the folder ``learned``; where that holds fares
    already, they are used as they are, and no earlier trip is read.
    """
    learned = learned or f"{run_folder(spark, 'fares')}/learned"
    checked = _normalized_year(spark, root, year).withColumn("broken_rules", rules.broken_rules(rules.trip_rules()))
    clean = checked.where("size(broken_rules) = 0")
    if not store.path_exists(spark, f"{learned}/_SUCCESS"):
        fares.learn_fares(clean.where(F.col("month") < month)).write.parquet(learned)
    known = spark.read.schema(fares.FARES_SCHEMA).parquet(learned)
    return fares.estimate_fares(clean.where(F.col("month") == month), known).select(
        "tpep_pickup_datetime", "PULocationID", "DOLocationID", "trip_distance", "fare_amount", "estimated_fare")
