"""Explicit schemas of the metering tables.

Readers always pass these schemas, so a file with an extra or re-ordered column
is read the same way and streaming sources never infer.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, TS, B, I, L = T.StringType(), T.DoubleType(), T.TimestampType(), T.BooleanType(), T.IntegerType(), T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


METER_REGISTRY = _schema(
    ("meter_id", S), ("meter_type", S), ("building", S), ("gateway", S), ("zone", S),
    ("is_main", B), ("description", S), ("tags", S), ("created_at", TS),
)

WIRED_METER = T.StructType([
    T.StructField("slave_id", I, True), T.StructField("meter_id", S, True), T.StructField("description", S, True),
])
GATEWAY_WIRING = _schema(("gateway", S), ("meter_type", S), ("meters", T.ArrayType(WIRED_METER, True)))

REGISTER_MAP = _schema(
    ("meter_type", S), ("field", S), ("offset", I), ("word_order", S), ("divisor", D), ("must_be_finite", B),
)

REGISTER_FRAMES = _schema(
    ("time", TS), ("round_id", L), ("gateway", S), ("slave_id", I),
    ("words", T.ArrayType(I, True)), ("error", S), ("received_at", TS),
)

POLL_ROUNDS = _schema(("round_id", L), ("collector_id", S), ("started_at", TS), ("ended_at", TS), ("skipped", B))

GATEWAY_STATUS = _schema(
    ("time", TS), ("gateway_name", S), ("connection_type", S), ("is_connected", B), ("error_message", S),
)

POWER_READINGS = _schema(
    ("time", TS), ("meter_id", S), ("power_kw", D), ("voltage", D), ("current_a", D), ("power_factor", D),
)
ENERGY_COUNTERS = _schema(("time", TS), ("meter_id", S), ("total_kwh", D))
WATER_READINGS = _schema(("time", TS), ("meter_id", S), ("flow_rate_m3h", D))
WATER_COUNTERS = _schema(("time", TS), ("meter_id", S), ("total_m3", D))
STEAM_READINGS = _schema(
    ("time", TS), ("meter_id", S), ("flow_rate_kgh", D), ("pressure_bar", D), ("temperature_c", D),
)

PLACEMENT = T.StructType([T.StructField(n, D, True) for n in ("left", "right", "top", "bottom")])
LAYOUT_ELEMENTS = _schema(
    ("layout_id", S), ("ordinal", I), ("name", S), ("type", S), ("text", S), ("field", S),
    ("placement", PLACEMENT), ("links", T.ArrayType(S, True)),
)

TABLES: dict[str, T.StructType] = {
    "meter_registry": METER_REGISTRY,
    "gateway_wiring": GATEWAY_WIRING,
    "register_map": REGISTER_MAP,
    "register_frames": REGISTER_FRAMES,
    "poll_rounds": POLL_ROUNDS,
    "gateway_status": GATEWAY_STATUS,
    "power_readings": POWER_READINGS,
    "energy_counters": ENERGY_COUNTERS,
    "water_readings": WATER_READINGS,
    "water_counters": WATER_COUNTERS,
    "steam_readings": STEAM_READINGS,
    "layout_elements": LAYOUT_ELEMENTS,
}

# The five raw history tables.
HISTORY_TABLES = ("power_readings", "energy_counters", "water_readings", "water_counters", "steam_readings")
