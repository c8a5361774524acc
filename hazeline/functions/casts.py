"""Safe casts that return null for invalid values instead of failing the load or coercing them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from hazeline.functions.clock import parse_time, to_utc_ntz

# Spark's built-in cast also accepts "NaN", "Infinity", "1d" and hex, which are invalid here.
_DECIMAL_PATTERN = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"


def to_double(value: Column, stored: DataType) -> Column:
    """Cast to double. Strings must be decimal, with optional padding, sign and exponent."""
    if isinstance(stored, StringType):
        return F.when(value.rlike(_DECIMAL_PATTERN), value.try_cast("double"))
    if isinstance(stored, (NumericType, BooleanType)):
        return value.cast("double")
    return F.lit(None).cast("double")


def to_long(value: Column, stored: DataType) -> Column:
    """Round to a long: half to even for floats, half away from zero for decimals and strings."""
    if isinstance(stored, IntegralType):
        return value.cast("long")
    double_value = to_double(value, stored)
    if isinstance(stored, (StringType, DecimalType)):
        # A double loses precision, so use it only as a range check before the exact decimal cast.
        decimal_value = F.when(F.abs(double_value) < 0.1, 0).when(
            F.abs(double_value) < 1e19, value.try_cast("dec(38)")
        )
        return decimal_value.try_cast("long")
    return F.bround(double_value).try_cast("long")


def to_int(value: Column, stored: DataType) -> Column:
    """Round to a 32-bit integer, returning null on overflow."""
    return to_long(value, stored).try_cast("int")


def to_time(value: Column, stored: DataType) -> Column:
    """Cast a timestamp, date or full datetime string to ``timestamp_ntz``."""
    if isinstance(stored, StringType):
        return parse_time(F.trim(value), separators=" T")
    if isinstance(stored, TimestampType):
        return to_utc_ntz(value)
    if isinstance(stored, (TimestampNTZType, DateType)):
        return value.cast("timestamp_ntz")
    return F.lit(None).cast("timestamp_ntz")


def to_text(value: Column, stored: DataType) -> Column:
    """Cast to string, formatting timezone-aware timestamps in UTC."""
    return (to_utc_ntz(value) if isinstance(stored, TimestampType) else value).cast(
        "string"
    )


_CASTS = {
    DoubleType(): to_double,
    LongType(): to_long,
    IntegerType(): to_int,
    TimestampNTZType(): to_time,
    StringType(): to_text,
}


def tolerant_cast(value: Column, stored: DataType, target_type: DataType) -> Column:
    """Cast from a file's stored type to one of the keyed table's column types."""
    return value if stored == target_type else _CASTS[target_type](value, stored)
