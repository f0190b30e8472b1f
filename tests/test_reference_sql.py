"""Every batch job equals its reference SQL on the sf0.01 tables and on the small odd tables."""

import pytest

from meltline.jobs import batch
from meltline.plans import sql as reference_sql

JOBS = {
    "gas_channel_features": batch.gas_channel_features,
    "operation_features": batch.operation_features,
    "addition_features": batch.addition_features,
    "blow_temperature_features": batch.blow_temperature_features,
    "blow_temperature_features_once": batch.blow_temperature_features_once,
    "blow_flow_features": batch.blow_flow_features,
    "blow_reading_pairs": batch.blow_reading_pairs,
    "scrap_charge_features": batch.scrap_charge_features,
    "static_features": batch.static_features,
    "pre_cutoff_gas": batch.pre_cutoff_gas,
    "pre_cutoff_operations": batch.pre_cutoff_operations,
    "gas_temperature_by_operation": batch.gas_temperature_by_operation,
    "downtime_by_label": batch.downtime_by_label,
    "material_usage_by_heat": batch.material_usage_by_heat,
    "operation_elapsed_time": batch.operation_elapsed_time,
    "tracked_operations": batch.tracked_operations,
    "addition_rank": batch.addition_rank,
    "split_spine": batch.split_spine,
    "exclude_heats": batch.exclude_heats_job,
    "drop_unlabeled": batch.drop_unlabeled_job,
    "label_summary": batch.label_summary,
    "late_row_audit": batch.late_row_audit,
    "orphan_heat_rows": batch.orphan_heat_rows,
    "repeated_row_counts": batch.repeated_row_counts,
    "header_duplicates": batch.header_duplicates,
    "heat_activity_summary": batch.heat_activity_summary,
    "validate_required_columns": batch.validate_required_columns,
    "hit_rate_persistence": batch.hit_rate_persistence,
    "fold_assignment": batch.fold_assignment,
    "baseline_cv_hit_rate": batch.baseline_cv_hit_rate,
    "sql_elapsed_functions": batch.sql_elapsed_functions,
    "blow_time_features": batch.blow_time_features,
    "blow_window_features": batch.blow_window_features,
    "heat_timeline_gaps": batch.heat_timeline_gaps,
    "heat_minute_states": batch.heat_minute_states,
    "blow_oxygen_check": batch.blow_oxygen_check,
    "clean_event_log": batch.clean_event_log,
    "repaired_gas_readings": batch.repaired_gas_readings,
    "similar_training_heats": batch.similar_training_heats,
}


def test_every_sql_file_has_a_job():
    assert set(reference_sql.names()) <= set(JOBS)


SKEW_PATH_JOBS = ["gas_channel_features", "operation_features", "addition_features", "blow_temperature_features",
                  "blow_temperature_features_once", "gas_temperature_by_operation", "blow_reading_pairs",
                  "late_row_audit", "orphan_heat_rows", "pre_cutoff_gas", "blow_window_features", "heat_timeline_gaps",
                  "heat_minute_states", "blow_oxygen_check", "repaired_gas_readings"]


@pytest.fixture
def tiny_thresholds(spark):
    """Thresholds small enough that the catch-all heat is a hot key, dimensions are never broadcast whole and
    percentiles take the ranked plan."""
    settings = {"spark.meltline.broadcastRows": "5", "spark.meltline.hotKeyRows": "3000",
                "spark.meltline.percentileBuffer": "50"}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k in settings:
        spark.conf.unset(k)
