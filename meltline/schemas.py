"""Declared schemas of the plant tables.

Each table is declared once with its Spark types, the columns that may never be NULL, and the time column
that places its rows on the heat's timeline.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _D, _S, _TS = T.LongType(), T.DoubleType(), T.StringType(), T.TimestampNTZType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "plavki": _struct(
        ("NPLV", _L), ("plavka_VR_NACH", _TS), ("plavka_VR_KON", _TS), ("plavka_NMZ", _S),
        ("plavka_NAPR_ZAD", _S), ("plavka_STFUT", _D), ("plavka_TIPE_FUR", _S), ("plavka_ST_FURM", _D),
        ("plavka_TIPE_GOL", _S), ("plavka_ST_GOL", _D),
    ),
    "chugun": _struct(
        ("NPLV", _L), ("VES", _D), ("T", _D), ("SI", _D), ("MN", _D), ("S", _D), ("P", _D), ("CR", _D),
        ("NI", _D), ("CU", _D), ("V", _D), ("TI", _D), ("DATA_ZAMERA", _TS),
    ),
    "chronom": _struct(
        ("a", _L), ("NPLV", _L), ("TYPE_OPER", _S), ("NOP", _S), ("VR_NACH", _TS), ("VR_KON", _TS), ("O2", _D),
    ),
    "sip": _struct(("NPLV", _L), ("VDSYP", _L), ("NMSYP", _S), ("VSSYP", _D), ("DAT_OTD", _TS)),
    "gas": _struct(
        ("NPLV", _L), ("Time", _TS), ("V", _D), ("T", _D), ("O2", _D), ("N2", _D), ("H2", _D), ("CO2", _D),
        ("CO", _D), ("AR", _D), ("T_furmy_1", _D), ("T_furmy_2", _D), ("O2_pressure", _D),
    ),
    "produv": _struct(("NPLV", _L), ("SEC", _TS), ("RAS", _D), ("POL", _D)),
    "lom": _struct(("NPLV", _L), ("VDL", _L), ("NML", _S), ("VES", _D)),
    "target_train": _struct(("NPLV", _L), ("TST", _D), ("C", _D)),
    "sample_submission": _struct(("NPLV", _L), ("TST", _D), ("C", _D)),
}

PLANT_TABLES = tuple(SCHEMAS)

# Columns that may hold NULL; every other declared column is required.
OPTIONAL: dict[str, frozenset[str]] = {
    "plavki": frozenset({"plavka_VR_NACH", "plavka_VR_KON"}),
    "chugun": frozenset({"DATA_ZAMERA"}),
    "chronom": frozenset({"VR_NACH", "VR_KON", "O2"}),
    "sip": frozenset({"DAT_OTD"}),
    "gas": frozenset({"Time"}),
    "produv": frozenset({"SEC"}),
    "lom": frozenset(),
    "target_train": frozenset({"TST", "C"}),
    "sample_submission": frozenset(),
}

# The time column that decides whether an event row happened before its heat's end.
EVENT_TIME = {"chronom": "VR_KON", "sip": "DAT_OTD", "gas": "Time", "produv": "SEC"}


def required_columns(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields if f.name not in OPTIONAL[table]]
