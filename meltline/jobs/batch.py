"""Batch jobs over a folder of plant tables: feature blocks, point-in-time inputs, breakdowns and audits."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from meltline.config import KEY
from meltline.plans import audit, event_log, explore, process, repairs, similar
from meltline.plans import features as fe
from meltline.plans import matrix as mx
from meltline.plans.spine import both_spines, drop_unlabeled, exclude_heats
from meltline.config import EXCLUDED_HEATS
from meltline.session import materialize, work_dir
from meltline.sources.tables import PlantTables


def _t(spark: SparkSession, data_dir: str) -> PlantTables:
    return PlantTables(spark, data_dir)


# Feature blocks
def static_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spine heats with every header and hot-metal row of their heat, no cutoff."""
    return fe.static_features(_t(spark, data_dir))


def operation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oxygen, counts and durations of tracked operations that ended before each spine heat's end."""
    return fe.operation_features(_t(spark, data_dir))


def addition_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per heat: statistics of four tracked materials added before the end, first and last material."""
    return fe.addition_features(_t(spark, data_dir))


def gas_channel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per heat: min, max, mean and deviation of eight off-gas channels before the end."""
    return fe.gas_channel_features(_t(spark, data_dir))


def blow_temperature_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per heat: gas temperature during blows before the end, each reading once per blow."""
    return fe.blow_temperature_features(_t(spark, data_dir))


def blow_temperature_features_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per heat: gas temperature during blows before the end, each reading once."""
    return fe.blow_temperature_features(_t(spark, data_dir), once=True)


def blow_flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per heat: oxygen flow and lance height recorded before the end."""
    return fe.blow_flow_features(_t(spark, data_dir))


def scrap_charge_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per heat: rows, weight and kinds of the scrap charge."""
    return fe.scrap_charge_features(_t(spark, data_dir))


# Point-in-time inputs and joins
def pre_cutoff_gas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gas readings strictly before their heat's end."""
    return fe.pre_cutoff_gas(_t(spark, data_dir))


def pre_cutoff_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operations that ended strictly before their heat's end."""
    return fe.pre_cutoff_operations(_t(spark, data_dir))


def blow_reading_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pre-end gas reading paired with every blow of its heat that contains it."""
    return fe.blow_reading_pairs(_t(spark, data_dir))


# Spines
def split_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both spines: training heats with labels and test heats with placeholders."""
    return both_spines(_t(spark, data_dir))


def exclude_heats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both spines without the excluded heats."""
    return exclude_heats(both_spines(_t(spark, data_dir)), EXCLUDED_HEATS)


def drop_unlabeled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both spines without excluded heats and without training heats missing a label."""
    return drop_unlabeled(exclude_heats(both_spines(_t(spark, data_dir)), EXCLUDED_HEATS))


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: heats, missing labels and label ranges."""
    return audit.label_summary(_t(spark, data_dir))


# Matrix
def train_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 90-column training matrix: spine, static columns and the four per-heat blocks."""
    return mx.feature_matrix(_t(spark, data_dir), "train")


def test_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 90-column test matrix."""
    return mx.feature_matrix(_t(spark, data_dir), "test")


def blow_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per heat: readings during blows before the end, and statistics of their CO, CO2 and O2."""
    return fe.blow_window_features(_t(spark, data_dir))


def blow_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per heat: blows ended before the end, their total seconds and oxygen."""
    return fe.blow_time_features(_t(spark, data_dir))


def extended_train_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training matrix plus scrap, blow-flow and blow-time blocks."""
    return mx.extended_feature_matrix(_t(spark, data_dir), "train")


def extended_test_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test matrix plus scrap, blow-flow and blow-time blocks."""
    return mx.extended_feature_matrix(_t(spark, data_dir), "test")


def feature_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block, role and position of every matrix column, from declared types."""
    roles = mx.column_roles(mx.matrix_schema())
    schema = "column string, block string, role string, position int"
    return spark.createDataFrame([Row(r.column, r.block, r.role, r.position) for r in roles], schema)


def feature_matrix_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 500 rows of the training matrix by heat number, to look at before a model is fitted."""
    return mx.preview(mx.feature_matrix(_t(spark, data_dir), "train"))


def feature_shift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the test heats' features look like the training heats'."""
    t = _t(spark, data_dir)
    return mx.feature_shift(materialize(mx.feature_matrix(t, "train")), materialize(mx.feature_matrix(t, "test")))


def categorical_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of categorical values fitted on the training matrix, for values of either matrix."""
    t = _t(spark, data_dir)
    train = mx.feature_matrix(t, "train")
    return mx.categorical_codes(train, mx.feature_matrix(t, "test"), mx.categorical_columns(train.schema))


# The course of heats
def heat_minute_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each heat's state per minute, from what was known by then."""
    return process.heat_minute_states(_t(spark, data_dir))


def blow_oxygen_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged oxygen of every blow beside the amount that its flow readings give."""
    return process.blow_oxygen_check(_t(spark, data_dir))


def clean_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean log and the quarantined rows to a new folder of the work folder; return the rows of both."""
    folder = work_dir(spark, os.path.join("event-log", uuid.uuid4().hex))
    clean, quarantine = event_log.write_event_log(
        materialize(event_log.clean_event_log(_t(spark, data_dir))), folder)
    return spark.read.parquet(clean).withColumn("problem", F.lit(None).cast("string")).unionByName(
        spark.read.parquet(quarantine))


# Breakdowns
def gas_temperature_by_operation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per heat and operation label: gas temperature statistics during that operation."""
    return explore.gas_temperature_by_operation(_t(spark, data_dir))


def downtime_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per heat and label: operations ended before the end, total minutes and seconds."""
    return explore.downtime_by_label(_t(spark, data_dir))


def material_usage_by_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per heat and material: additions before the end, weights and times."""
    return explore.material_usage_by_heat(_t(spark, data_dir))


def operation_elapsed_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every operation with elapsed minutes, rounded seconds and interval parts."""
    return explore.operation_elapsed_time(_t(spark, data_dir))


def tracked_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operations matching a tracked label or prefix, with the rule that matched."""
    return explore.tracked_operations(_t(spark, data_dir))


def addition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-end additions numbered from each heat's first and last."""
    return explore.addition_rank(_t(spark, data_dir))


def approx_blow_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p10, p50, p90 of blow temperature per heat, bounded memory."""
    return explore.approx_blow_percentiles(_t(spark, data_dir))


def approx_gas_channel_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median of each gas channel per heat before its end."""
    return explore.approx_gas_channel_medians(_t(spark, data_dir))


# Audits
def late_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event table: rows before, at or after the end, without time, and of heats without end."""
    return audit.late_row_audit(_t(spark, data_dir))


def orphan_heat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: rows of heats in neither spine and of heats without a header."""
    return audit.orphan_heat_rows(_t(spark, data_dir))


def repeated_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: rows, distinct rows and extra copies."""
    return audit.repeated_row_counts(_t(spark, data_dir))


def header_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heats with several header or hot-metal rows."""
    return audit.header_duplicates(_t(spark, data_dir))


def validate_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts per column and violations in required columns."""
    return audit.validate_required_columns(_t(spark, data_dir))


def heat_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per heat seen in any log: rows per log, first and last event, header presence."""
    return audit.heat_activity_summary(_t(spark, data_dir))



# Folds and simple scores
def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training heat's cross-validation fold, from a seeded hash."""
    from meltline.models.evaluation import assign_folds
    return assign_folds(mx.feature_matrix(_t(spark, data_dir), "train").select(KEY))


def baseline_cv_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit rate per fold of predicting each target by its mean over the other folds."""
    from meltline.models.evaluation import assign_folds, baseline_cv_hit_rate as score
    matrix = mx.feature_matrix(_t(spark, data_dir), "train").select(KEY, "TST", "C")
    return score(matrix, assign_folds(matrix))


def heat_timeline_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pauses of more than three seconds between neighbouring gas readings of a heat."""
    return audit.heat_timeline_gaps(_t(spark, data_dir))


def hit_rate_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit rate of predicting each heat by the previous heat's labels."""
    from meltline.models.evaluation import persistence_hit_rate
    t = _t(spark, data_dir)
    labels = drop_unlabeled(exclude_heats(both_spines(t).where(F.col("split") == "train"), EXCLUDED_HEATS))
    return persistence_hit_rate(labels.select(KEY, "TST", "C"))


def sql_elapsed_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blow minutes and seconds per heat, computed by SQL with the named functions."""
    from meltline.plans.sql_blocks import blow_time_by_sql
    return blow_time_by_sql(spark, _t(spark, data_dir).chronom)


def sql_feature_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """An example feature block built from a SQL template (scrap weight and blow time)."""
    from meltline.plans.sql_blocks import SCRAP_AND_BLOW_TEMPLATE, sql_block
    return sql_block(spark, _t(spark, data_dir), SCRAP_AND_BLOW_TEMPLATE, split="train")


def prediction_csv_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the test spine as a prediction file of its own and read it back in file order."""
    from meltline.sources.sink import read_predictions_csv, write_predictions_csv
    path = os.path.join(work_dir(spark, "predictions"), f"sample_submission-{uuid.uuid4().hex}.csv")
    write_predictions_csv(_t(spark, data_dir).sample_submission, path)
    return read_predictions_csv(spark, path)


def repaired_gas_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gas readings whose faulty temperatures are replaced by values from neighbouring readings."""
    return repairs.repaired_gas_readings(_t(spark, data_dir))


def similar_training_heats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten training heats with the most similar charge for each test heat."""
    return similar.similar_training_heats(_t(spark, data_dir))
