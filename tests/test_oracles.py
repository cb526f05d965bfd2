"""Each job with expected-result SQL returns what DuckDB computes over the same tables."""

import os

import pytest

import oracle
from lantern.plans import documents, documents_sql, sensors, sensors_sql, warehouse, warehouse_sql

CASES = [
    (warehouse, warehouse_sql, name)
    for name in [
        "normalized_trips", "monthly_summary", "avg_total_by_passengers", "trip_row_counts", "out_of_month_audit",
        "trip_out_of_bounds_flags", "trip_quality_report", "trip_rule_hits", "source_quality_gate",
        "summary_domain_check", "summary_duplicate_keys", "summary_violations", "target_quality_gate",
        "monthly_trip_totals", "summary_serving_view", "summary_upsert", "trip_month_landing",
        "trip_table_declare", "trip_clustered_layout", "zone_hourly_demand", "gated_summary_load",
        "served_summary_reconciliation", "clean_trip_load", "monthly_delivery_load",
        "trips_under_way", "served_summary_repair",
    ]
] + [
    (documents, documents_sql, name)
    for name in [
        "document_time_extent", "document_backfill", "backfill_report", "trip_id_duplicates",
        "document_time_to_utc", "zone_day_lookup", "nearest_pickups", "tagged_month_counts",
        "document_reconciliation", "pickup_time_types", "field_presence", "local_month_counts",
        "cross_store_counts", "document_backfill_manual_window",
    ]
] + [
    (sensors, sensors_sql, name)
    for name in [
        "decoded_sensor_events", "corrupt_sensor_messages", "sensor_dedup", "curated_sensor_events",
        "curated_with_ingest_fallback", "late_sensor_events", "sensor_watermark_replay", "sensor_quarantine",
        "late_lag_histogram", "curated_counts_by_date", "sensor_stream_quality", "sensor_stream_on_broker", "sensor_retry_recovery",
        "device_hourly_windows", "device_fault_episodes", "curated_site_line_store",
    ]
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,sql_module,name", CASES, ids=[c[2] for c in CASES])
def test_matches_expected_sql(spark, data_root, folder, module, sql_module, name):
    root = os.path.join(data_root, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    sql = getattr(sql_module, f"{name.upper()}_SQL")
    oracle.assert_same(getattr(module, name)(spark, root), sql, root)
