"""Schemas for readings: an AQI and eight pollutant concentrations per site and timestamp."""

from pyspark.sql.types import (
    ArrayType,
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

# Time zone of stored readings, and the fixed UTC offset used to fetch batches.
LOCAL_ZONE = "Europe/Kyiv"
FETCH_ZONE = "+03:00"

# Valid AQI levels and their labels.
AQI_LABELS = {1: "Good", 2: "Fair", 3: "Moderate", 4: "Poor", 5: "Very Poor"}
POOR_LEVELS = (4, 5)

# API component names mapped to column names, in table order.
COMPONENTS = {
    "co": "co_ugm3",
    "no": "no_ugm3",
    "no2": "no2_ugm3",
    "o3": "o3_ugm3",
    "so2": "so2_ugm3",
    "pm2_5": "pm25_ugm3",
    "pm10": "pm10_ugm3",
    "nh3": "nh3_ugm3",
}
POLLUTANTS = tuple(COMPONENTS.values())

# Maximum length, in characters, of each string column in the keyed table.
TEXT_WIDTHS = {"day_local": 10, "ts_local_str": 19, "aqi_category": 16}

SITE = ("lat", "lon")
KEY = ("ts_local", *SITE)
MEASURES = ("aqi", *POLLUTANTS)


def struct_of(*schemas: StructType, **fields: DataType) -> StructType:
    """Merge ``schemas`` and then ``fields`` into one struct; duplicate names take the last type."""
    types = {
        field.name: field.dataType for schema in schemas for field in schema
    } | fields
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


COORD_SCHEMA = struct_of(lon=DoubleType(), lat=DoubleType())
ELEMENT_SCHEMA = struct_of(
    dt=LongType(),
    main=struct_of(aqi=LongType()),
    components=struct_of(**dict.fromkeys(COMPONENTS, DoubleType())),
)
DOCUMENT_SCHEMA = struct_of(coord=COORD_SCHEMA, list=ArrayType(ELEMENT_SCHEMA))

READING_SCHEMA = struct_of(
    day_local=StringType(),
    ts_local_str=StringType(),
    ts_local=TimestampNTZType(),
    lat=DoubleType(),
    lon=DoubleType(),
    aqi=IntegerType(),
    aqi_category=StringType(),
    **dict.fromkeys(POLLUTANTS, DoubleType()),
)
READING_COLUMNS = tuple(READING_SCHEMA.names)
NON_KEY_COLUMNS = tuple(name for name in READING_COLUMNS if name not in KEY)

# The processed layer preserves the AQI as returned by the API, as a 64-bit integer.
PROCESSED_READING_SCHEMA = struct_of(READING_SCHEMA, aqi=LongType())
TEXT_READING_SCHEMA = struct_of(**dict.fromkeys(READING_COLUMNS, StringType()))
RUN_SCHEMA = struct_of(batch_day=DateType(), run_tag=StringType())
