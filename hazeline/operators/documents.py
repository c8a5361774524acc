"""Parse response bodies into typed documents and flatten them into readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from hazeline.functions.evaluation import with_pushdown_barrier
from hazeline.functions.json_text import (
    fits_frame,
    unwrap_object,
    is_json_object,
    parse_wrapped_json,
    strict_options,
    strip_inner_quotes,
)
from hazeline.operators.constraints import all_not_null
from hazeline.schema import (
    COMPONENTS,
    DOCUMENT_SCHEMA,
    ELEMENT_SCHEMA,
    MEASURES,
    SITE,
    struct_of,
)


def parse_documents(
    df: DataFrame,
    json_col: str,
    schema: StructType = DOCUMENT_SCHEMA,
    allow_non_finite: bool = False,
) -> DataFrame:
    """Replace a JSON string column with a ``corrupt`` flag and the fields of ``schema``.

    Input that is not exactly one well-formed object is flagged as corrupt and has null fields.
    Otherwise, a value of the wrong type becomes null without affecting other values. Conforming
    documents are parsed once; only the rest are revalidated and parsed element by element.
    """
    text, wrapper = F.col(json_col), F.col("_frame")
    options = strict_options(allow_non_finite)
    is_conforming = fits_frame(wrapper)
    fallback_schema = struct_of(schema, list=ArrayType(StringType()))
    fallback = F.from_json(strip_inner_quotes(text), fallback_schema, options)
    other_cols = [name for name in df.columns if name != json_col]

    wrapped_df = df.withColumn(
        "_frame",
        with_pushdown_barrier(parse_wrapped_json(text, schema, allow_non_finite)),
    )
    parse_results = F.struct(
        F.when(is_conforming, unwrap_object(wrapper)).alias("exact"),
        F.when(~is_conforming & is_json_object(text, allow_non_finite), fallback).alias(
            "loose"
        ),
    )
    parsed_df = wrapped_df.select(
        *other_cols, with_pushdown_barrier(parse_results).alias("_parsed")
    )

    fallback_fields = {name: F.col(f"_parsed.loose.{name}") for name in schema.names}
    fallback_fields["list"] = F.transform(
        fallback_fields["list"], lambda e: F.from_json(e, ELEMENT_SCHEMA, options)
    )
    return parsed_df.select(
        *other_cols,
        (F.isnull("_parsed.exact") & F.isnull("_parsed.loose")).alias("corrupt"),
        *[
            F.coalesce(f"_parsed.exact.{name}", fallback_fields[name]).alias(name)
            for name in schema.names
        ],
    )


def explode_readings(documents: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``list`` into one row per ``element``, with a 1-based ``item_no``.

    A document without elements is dropped, or kept with a null ``item_no`` if ``keep_empty`` is set.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    other_cols = [name for name in documents.columns if name != "list"]
    exploded_df = documents.select(
        *other_cols, explode("list").alias("item_no", "element")
    )
    return exploded_df.withColumn("item_no", F.col("item_no") + 1)


def flatten_fields(elements: DataFrame) -> DataFrame:
    """Flatten the ``coord`` and ``element`` structs into top-level reading columns."""
    other_cols = [name for name in elements.columns if name not in ("coord", "element")]
    return elements.selectExpr(
        *other_cols,
        "coord.lat AS lat",
        "coord.lon AS lon",
        "element.dt AS dt",
        "element.main.aqi AS aqi",
        *[
            f"element.components.`{field}` AS {name}"
            for field, name in COMPONENTS.items()
        ],
    )


def flatten_readings(documents: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Flatten each list element into a raw reading, keeping its document's other columns."""
    return flatten_fields(explode_readings(documents, keep_empty))


def get_keyed_readings(documents: DataFrame) -> DataFrame:
    """Return the flattened readings that have a timestamp and both coordinates."""
    return flatten_readings(documents).filter(all_not_null("dt", *SITE))


def scan_responses(responses: DataFrame) -> DataFrame:
    """Extract raw readings from HTTP 200 responses; a corrupt body yields one null reading."""
    bodies = responses.filter("http_status = 200").select("response_id", "body")
    readings = flatten_readings(parse_documents(bodies, "body"), keep_empty=True)
    return (
        readings.filter("corrupt OR item_no IS NOT NULL")
        .fillna({"item_no": 0})
        .select("response_id", "item_no", "corrupt", *SITE, "dt", *MEASURES)
    )
