"""Declared schemas of the seven raw tables and the rules the source database enforced.

Files enforce none of these rules, so ``operators.audits`` checks them as jobs.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
DATE, TS = T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "wells": _schema(("well_id", S), ("well_name", S), ("field_name", S), ("latitude", D),
                     ("longitude", D), ("depth_m", I), ("status", S)),
    "production": _schema(("id", L), ("well_id", S), ("prod_date", DATE), ("oil_tons", D),
                          ("water_tons", D), ("gas_m3", D)),
    "telemetry": _schema(("id", L), ("well_id", S), ("ts", TS), ("flow_rate_tpd", D),
                         ("pressure_bar", D), ("temperature_c", D), ("power_kw", D),
                         ("downtime_min", I)),
    "well_targets": _schema(("id", L), ("well_id", S), ("target_date", DATE),
                            ("daily_flow_tpd", D)),
    "pump_sensors": _schema(("id", L), ("pump_id", S), ("well_id", S), ("ts", TS),
                            ("vibration_mm_s", D), ("temperature_c", D), ("current_a", D),
                            ("rpm", D)),
    "pump_failures": _schema(("failure_id", L), ("pump_id", S), ("well_id", S),
                             ("failure_ts", TS), ("failure_type", S)),
    "deliveries": _schema(("delivery_id", L), ("route_id", S), ("driver_id", S),
                          ("delivery_date", DATE), ("distance_km", D), ("volume_m3", D),
                          ("cost_usd", D), ("delay_hours", D), ("weather", S)),
}

RAW_TABLES = list(RAW_SCHEMAS)

# Column each table is split by in the lake; wells has none and is written whole.
DATE_COLUMNS: dict[str, str] = {
    "production": "prod_date",
    "telemetry": "ts",
    "well_targets": "target_date",
    "pump_sensors": "ts",
    "pump_failures": "failure_ts",
    "deliveries": "delivery_date",
}

# NOT NULL columns of the source schema.
REQUIRED: dict[str, list[str]] = {
    "wells": ["well_id", "well_name", "field_name"],
    "production": ["id", "prod_date"],
    "telemetry": ["id", "ts"],
    "well_targets": ["id", "target_date", "daily_flow_tpd"],
    "pump_sensors": ["id", "pump_id", "ts"],
    "pump_failures": ["failure_id", "pump_id", "failure_ts"],
    "deliveries": ["delivery_id", "route_id", "driver_id", "delivery_date"],
}

# Declared VARCHAR lengths, in characters.
MAX_LENGTHS: dict[str, int] = {
    "well_id": 16, "pump_id": 16,
    "well_name": 64, "field_name": 64, "failure_type": 64,
    "status": 32, "weather": 32,
    "route_id": 32, "driver_id": 32,
}

# Unique keys besides each table's first column.
UNIQUE_KEYS: dict[str, list[list[str]]] = {
    "production": [["well_id", "prod_date"]],
    "well_targets": [["well_id", "target_date"]],
}

# Tables whose well_id must name a row of wells.
WELL_CHILDREN = ["production", "telemetry", "well_targets", "pump_sensors", "pump_failures"]

# Column defaults of the source schema, applied when a feed omits the column.
DEFAULTS: dict[str, dict[str, object]] = {
    "wells": {"status": "active"},
    "telemetry": {"downtime_min": 0},
    "deliveries": {"delay_hours": 0.0},
}


def key_column(table: str) -> str:
    """The primary key: each table's first column."""
    return RAW_SCHEMAS[table].fieldNames()[0]


def length_columns(table: str) -> list[str]:
    return [c for c in RAW_SCHEMAS[table].fieldNames() if c in MAX_LENGTHS]


def double_columns(table: str) -> list[str]:
    return [f.name for f in RAW_SCHEMAS[table].fields if isinstance(f.dataType, T.DoubleType)]
