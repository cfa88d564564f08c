"""Schemas and column constants for the stored tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PLACE_COLUMNS = ("city", "state", "country", "timezone")
MEASURES = ("temperature_f_", "humidity_pct_", "visibility_mi_", "wind_speed_mph_")

# Valid severity levels, from least to most severe. Stored values may be out of range.
SEVERITY_LEVELS = (1, 2, 3, 4)
SEVERE_LEVELS = (3, 4)

# Band width used to bin each measure, in that measure's unit.
BAND_WIDTHS = {
    "temperature_f_": 10,
    "humidity_pct_": 10,
    "visibility_mi_": 1,
    "wind_speed_mph_": 5,
}

# Normalized names of the string columns in a raw accident report.
REPORT_COLUMNS = (
    "id",
    "severity",
    "start_time",
    "end_time",
    "start_lat",
    "start_lng",
    "distance_mi_",
    "description",
    "street",
    *PLACE_COLUMNS,
    *MEASURES,
    "weather_condition",
)

_TEXT = StringType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


BRONZE = _build_schema(
    **dict.fromkeys(REPORT_COLUMNS, _TEXT), situation_date=DateType()
)

SILVER_ACCIDENTS = _build_schema(
    id=_TEXT,
    severity=IntegerType(),
    start_time=_TEXT,
    end_time=_TEXT,
    start_lat=_TEXT,
    start_lng=_TEXT,
    **dict.fromkeys(PLACE_COLUMNS, _TEXT),
    distance_mi_=DoubleType(),
    event_date=DateType(),
)

SILVER_WEATHER = _build_schema(
    id=_TEXT,
    start_time=DateType(),
    **dict.fromkeys(MEASURES, DoubleType()),
    weather_condition=_TEXT,
)

TABLES = {
    "drop_files": _build_schema(
        file_name=_TEXT, header_line=_TEXT, arrived_at=TimestampNTZType()
    ),
    "drop_lines": _build_schema(line_id=LongType(), file_name=_TEXT, line_text=_TEXT),
    "bronze_accidents": BRONZE,
    "silver_accidents": SILVER_ACCIDENTS,
    "silver_weather": SILVER_WEATHER,
    "page_requests": _build_schema(
        request_id=LongType(),
        requested_at=TimestampNTZType(),
        route=_TEXT,
        offset_text=_TEXT,
        limit_text=_TEXT,
    ),
}
