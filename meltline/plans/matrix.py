"""The feature matrix: one row per spine row with the static attributes and all per-heat blocks.

Each block is reduced to one row per heat before it is joined, so the joins onto the spine move only small
per-heat rows. The matrix never fills NULLs: a heat without surviving events keeps NULL block columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meltline.config import EXCLUDED_HEATS, GAS_CHANNELS, KEY, MATERIALS, OPERATION_RULES, TARGETS
from meltline.operators.ordering import POS, ordered_positions
from meltline.plans import features as fe
from meltline.plans.spine import drop_unlabeled, exclude_heats, split_spine
from meltline.schemas import SCHEMAS
from meltline.sources.tables import PlantTables

BLOCKS = ("static", "operations", "additions", "gas", "blow", "scrap", "blow_flow", "blow_time")
CATEGORICAL = ("plavka_NMZ", "plavka_NAPR_ZAD", "plavka_TIPE_FUR", "plavka_TIPE_GOL", "first_sip", "last_sip")


def model_spine(tables: PlantTables, split: str) -> DataFrame:
    """The spine of a split after excluding the fixed heats and, for training, unlabeled rows."""
    return drop_unlabeled(exclude_heats(split_spine(tables, split), EXCLUDED_HEATS))


def feature_matrix(tables: PlantTables, split: str) -> DataFrame:
    """NPLV, TST, C, the static columns, then the operation, addition, gas and blow features (90 columns)."""
    spine = model_spine(tables, split).select(KEY, *TARGETS)
    return merge_blocks(fe.static_features(tables, spine), [
        fe.operation_features(tables), fe.addition_features(tables), fe.gas_and_blow_features(tables)])


def extended_feature_matrix(tables: PlantTables, split: str) -> DataFrame:
    """The feature matrix plus the scrap charge, blow-flow readings and blow time of each heat.

    Final carbon and temperature depend on how long oxygen was blown and on the scrap charged, which the
    base blocks do not measure directly.
    """
    return merge_blocks(feature_matrix(tables, split), [
        fe.scrap_charge_features(tables), fe.blow_flow_features(tables), fe.blow_time_features(tables)])


def merge_blocks(spine: DataFrame, blocks: list[DataFrame], key: str = KEY) -> DataFrame:
    """Left-join per-heat blocks onto the spine in order; a column name appearing twice is an error."""
    seen = set(spine.columns)
    out = spine
    for block in blocks:
        clash = (set(block.columns) - {key}) & seen
        if clash:
            raise ValueError(f"feature blocks repeat columns: {sorted(clash)}")
        seen |= set(block.columns)
        out = out.join(block, key, "left")
    return out


def preview(df: DataFrame, n: int = 500, key: str = KEY) -> DataFrame:
    """The first ``n`` rows in key order, so a preview is the same on every run."""
    return df.orderBy(key).limit(n)


@dataclass(frozen=True)
class ColumnRole:
    column: str
    block: str
    role: str
    position: int | None


_ROLE = {T.TimestampNTZType: "time", T.TimestampType: "time", T.DoubleType: "float", T.LongType: "int",
         T.IntegerType: "int", T.StringType: "categorical"}
_ROLE_ORDER = {"float": 0, "int": 1, "categorical": 2}


def block_columns() -> dict[str, list[str]]:
    """The columns each block contributes to the matrix, in output order (known without building plans)."""
    static = [f.name for t in ("plavki", "chugun") for f in SCHEMAS[t].fields if f.name != KEY]
    return {
        "static": static,
        "operations": ["sum_O2", *[r[0] for r in OPERATION_RULES]],
        "additions": [f"{p}_{s}" for p, _ in MATERIALS for s in ("cnt", "sum", "avg", "std")]
        + ["first_sip", "last_sip"],
        "gas": [f"{s}_{ch.lower()}" for ch in GAS_CHANNELS for s in ("min", "max", "avg", "srd")],
        "blow": list(fe.BLOW_T_COLUMNS),
        "scrap": ["lom_rows", "lom_total_kg", "lom_max_kg", "lom_kinds"],
        "blow_flow": ["blow_rows", *[f"{s}_{c}" for c in ("ras", "pol") for s in ("min", "max", "avg", "std")]],
        "blow_time": ["blow_ops", "blow_sec", "blow_o2"],
    }


def matrix_schema() -> T.StructType:
    """Names and types of the feature matrix from the declared table schemas, without reading any table."""
    static = {f.name: f.dataType for t in ("plavki", "chugun") for f in SCHEMAS[t].fields}
    targets = {f.name: f.dataType for f in SCHEMAS["target_train"].fields}
    columns = block_columns()
    fields = [T.StructField(c, targets[c]) for c in (KEY, *TARGETS)]
    fields += [T.StructField(c, static[c]) for c in columns["static"]]
    for block in ("operations", "additions", "gas", "blow"):
        for c in columns[block]:
            counted = c.endswith("_cnt") if block == "additions" else block == "operations" and c != "sum_O2"
            kind = T.StringType() if c in CATEGORICAL else T.LongType() if counted else T.DoubleType()
            fields.append(T.StructField(c, kind))
    return T.StructType(fields)


def column_roles(matrix_schema: T.StructType) -> list[ColumnRole]:
    """Role of every matrix column but the key and targets, from the declared types (no data is read).

    Features are ordered by block, then float, int, categorical, then name in code-point order.
    """
    block_of = {c: b for b, cols in block_columns().items() for c in cols}
    types = {f.name: f.dataType for f in matrix_schema.fields}
    cols = [c for c in matrix_schema.names if c not in (KEY, *TARGETS)]
    unknown = [c for c in cols if c not in block_of]
    if unknown:
        raise ValueError(f"matrix columns outside every block: {unknown}")
    roles = {c: _ROLE[type(types[c])] for c in cols}
    features = sorted((c for c in cols if roles[c] != "time"),
                      key=lambda c: (BLOCKS.index(block_of[c]), _ROLE_ORDER[roles[c]], c))
    pos = {c: i + 1 for i, c in enumerate(features)}
    return [ColumnRole(c, block_of[c], roles[c], pos.get(c)) for c in cols]


def feature_columns(matrix_schema: T.StructType) -> list[str]:
    """The ordered feature names (time columns excluded)."""
    roles = [r for r in column_roles(matrix_schema) if r.position is not None]
    return [r.column for r in sorted(roles, key=lambda r: r.position)]


def categorical_columns(matrix_schema: T.StructType) -> list[str]:
    return [r.column for r in column_roles(matrix_schema) if r.role == "categorical"]


def _stack_categoricals(matrix: DataFrame, columns: list[str]) -> DataFrame:
    return matrix.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("r")).select("r.*")


def categorical_codes(train: DataFrame, test: DataFrame, columns: list[str]) -> DataFrame:
    """Codes of categorical values fitted on the training matrix, for every value seen in either matrix.

    Training values get 0, 1, ... in code-point order per column; NULL and unseen values share code k, the
    number of distinct training values of that column.
    """
    train_vals = _stack_categoricals(train, columns).distinct()
    known = train_vals.where(F.col("value").isNotNull())
    ranked = ordered_positions(known, ["column"], ["value"]).select(
        "column", "value", F.col(POS).cast("int").alias("code"))
    k = known.groupBy("column").agg(F.count(F.lit(1)).cast("int").alias("_k"))
    seen = train_vals.withColumn("seen_in_train", F.lit(True))
    all_vals = train_vals.unionByName(_stack_categoricals(test, columns)).distinct()
    out = (all_vals
           .join(ranked, ["column", "value"], "left")
           .join(seen, (all_vals["column"] == seen["column"]) & all_vals["value"].eqNullSafe(seen["value"]),
                 "left")
           .select(all_vals["column"], all_vals["value"], ranked["code"], F.col("seen_in_train")))
    out = out.join(k, "column", "left")
    return out.select(
        "column", "value",
        F.coalesce(F.col("code"), F.col("_k"), F.lit(0)).cast("int").alias("code"),
        F.coalesce(F.col("seen_in_train"), F.lit(False)).alias("seen_in_train"),
    )


def feature_shift(train: DataFrame, test: DataFrame) -> DataFrame:
    """One row per feature: how far the test matrix lies from the training matrix.

    ``test_unseen`` counts test values outside the training range (numbers) or equal to no training value (text).
    ``shift`` is the difference of the means in sample standard deviations of the training values; it and the means
    are NULL for text. Each matrix is reduced to one row, so only a few numbers per feature reach the driver.
    """
    roles = sorted((r for r in column_roles(train.schema) if r.position is not None), key=lambda r: r.position)
    text = [r.column for r in roles if r.role == "categorical"]
    numbers = [r.column for r in roles if r.role != "categorical"]

    def summary(matrix: DataFrame, *more: Column) -> Row:
        return matrix.agg(*[F.count_if(F.col(r.column).isNull()).alias(f"nulls {r.column}") for r in roles],
                          *[F.avg(c).alias(f"mean {c}") for c in numbers], *more).first()

    old = summary(train, *[f(c).alias(f"{name} {c}") for c in numbers
                           for name, f in (("low", F.min), ("high", F.max), ("spread", F.stddev_samp))])
    new = summary(test, *[
        (F.count(c) if old[f"low {c}"] is None else
         F.count_if((F.col(c) < old[f"low {c}"]) | (F.col(c) > old[f"high {c}"]))).alias(f"unseen {c}") for c in numbers])
    unseen = _stack_categoricals(test, text).where(F.col("value").isNotNull()).join(
        _stack_categoricals(train, text).distinct(), ["column", "value"], "left_anti").groupBy("column").count()
    unseen_text = {r["column"]: r["count"] for r in unseen.collect()}

    rows = []
    for r in roles:
        c, means, shift = r.column, (None, None), None
        if c in numbers:
            means = old[f"mean {c}"], new[f"mean {c}"]
            if None not in means and old[f"low {c}"] < old[f"high {c}"]:
                shift = (means[1] - means[0]) / old[f"spread {c}"]
        rows.append((c, r.role, old[f"nulls {c}"], new[f"nulls {c}"],
                     new[f"unseen {c}"] if c in numbers else unseen_text.get(c, 0), *means, shift))
    return train.sparkSession.createDataFrame(
        rows, "feature string, role string, train_nulls long, test_nulls long, test_unseen long, "
              "train_mean double, test_mean double, shift double")
