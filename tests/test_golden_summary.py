"""Hand-worked served-summary cases: domain rules, duplicate keys, totals, upsert."""

from decimal import Decimal

from lantern.operators import summary
from lantern.session import run_folder
from lantern.sources import store
from lantern.sources.tables import SUMMARY_KEYS, SUMMARY_SCHEMA

# Made-up dirty summary rows, each breaking a known set of rules.
DIRTY = [
    (2019, 1, Decimal("1"), Decimal("15"), 3),
    (2019, 1, Decimal("1"), Decimal("15"), 3),
    (2019, 1, Decimal("1"), Decimal("15"), 3),
    (2019, 13, Decimal("1.5"), Decimal("-1"), -2),
    (2019, 2, None, Decimal("1000"), 0),
    (2019, 2, Decimal("-2"), Decimal("1000.01"), 1),
    (2019, 3, Decimal("-1"), None, 1),
]


def dirty(spark):
    return spark.createDataFrame(DIRTY, SUMMARY_SCHEMA)


def test_domain_counts(spark):
    row = summary.check_summary_domain(dirty(spark)).first().asDict()
    assert row == {"month_out_of_range": 1, "negative_trips": 1, "avg_out_of_range": 2, "pax_null": 1,
                   "pax_fractional": 1, "pax_below_minus_one": 1}


def test_duplicate_keys(spark):
    row = summary.check_duplicate_keys(dirty(spark)).first()
    assert (row.surplus_rows, row.repeated_keys) == (2, 1)


def test_violations_total(spark):
    assert summary.summary_violations(dirty(spark)).first().violations_total == 9


def test_empty_summary_gives_zero(spark):
    empty = spark.createDataFrame([], SUMMARY_SCHEMA)
    assert summary.summary_violations(empty).first().violations_total == 0


def test_serving_view_turns_sentinel_into_null(spark):
    rows = summary.serving_view(dirty(spark)).collect()
    assert rows[-1].passenger_count is None and rows[5].passenger_count == Decimal("-2.00")


def test_upsert_replaces_keys_keeps_the_rest_and_is_idempotent(spark):
    folder = run_folder(spark, "test_upsert")
    target = f"{folder}/target"
    base = dirty(spark)
    base.write.mode("overwrite").partitionBy("year").parquet(target)
    updates = spark.createDataFrame([(2019, 1, Decimal("1"), Decimal("20"), 9), (2019, 4, Decimal("2"), Decimal("5"), 1)],
                                    SUMMARY_SCHEMA)
    once = store.upsert(spark, updates, target, SUMMARY_KEYS, SUMMARY_SCHEMA, "year", f"{folder}/s").collect()
    twice = store.upsert(spark, updates, target, SUMMARY_KEYS, SUMMARY_SCHEMA, "year", f"{folder}/s").collect()
    assert sorted(map(tuple, once), key=str) == sorted(map(tuple, twice), key=str)
    jan = [r for r in once if r.month == 1]
    assert len(jan) == 1 and jan[0].n_trips == 9
    assert len(once) == len(DIRTY) - 3 + 2


def test_upsert_rejects_repeated_or_null_keys(spark):
    folder = run_folder(spark, "test_upsert_reject")
    bad = spark.createDataFrame([(2019, 1, None, Decimal("1"), 1)], SUMMARY_SCHEMA)
    try:
        store.upsert(spark, bad, f"{folder}/t", SUMMARY_KEYS, SUMMARY_SCHEMA, "year", f"{folder}/s")
    except store.UpsertRejected:
        return
    raise AssertionError("NULL key accepted")
