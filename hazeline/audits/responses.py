"""Audits of API requests and responses."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions.clock import local_date
from hazeline.functions.evaluation import with_pushdown_barrier
from hazeline.functions.json_text import is_json_object, number_field_names
from hazeline.functions.values import map_codes_to_labels
from hazeline.lineage import checkpoint
from hazeline.operators.requests import REQUEST_KEY
from hazeline.schema import FETCH_ZONE
from hazeline.sources.service import MAX_ATTEMPTS, is_valid_response

# Nesting levels that field_census flattens per pass; matches the depth of the API's responses.
_LEVELS_PER_PASS = 4


def requested_day(window_zone: str = FETCH_ZONE) -> Column:
    """Return the ``batch_day`` whose fetch window contains the request's ``start_ts``."""
    return local_date(F.col("start_ts"), window_zone).alias("batch_day")


def fetch_reliability(responses: DataFrame) -> DataFrame:
    """Count first-attempt successes, successful retries, failures and errors, per batch day."""
    status = F.col("http_status")
    is_valid = F.col("good")
    count_conditions = {
        "n_responses": F.lit(True),
        "n_throttled": status == 429,
        "n_no_answer": status.isNull(),
        "n_corrupt": (status == 200) & ~is_valid,
    }
    successful_attempt = F.when(
        is_valid & F.col("attempt").between(1, MAX_ATTEMPTS), F.col("attempt")
    )
    requests_df = (
        responses.withColumn("good", is_valid_response())
        .groupBy(*REQUEST_KEY)
        .agg(
            F.min(successful_attempt).alias("answered_at"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ],
        )
    )
    first_successful_attempt = F.col("answered_at")
    return requests_df.groupBy(requested_day()).agg(
        F.count("*").alias("n_requests"),
        F.count_if(first_successful_attempt == 1).alias("n_first_try"),
        F.count_if(first_successful_attempt > 1).alias("n_recovered"),
        F.count_if(first_successful_attempt.isNull()).alias("n_failed"),
        *[F.sum(name).alias(name) for name in count_conditions],
    )


def field_census(responses: DataFrame) -> DataFrame:
    """Count field paths and JSON types at any depth in well-formed responses, per batch day.

    Bodies are parsed as variants and flattened one level at a time. Each pass aggregates per
    response before the shuffle and leaves still-nested values for the next, until none remain.
    """
    body, parsed = F.col("body"), F.col("parsed")
    valid_df = responses.filter((F.col("http_status") == 200) & is_json_object(body))
    valid_df = valid_df.withColumn(
        "parsed", with_pushdown_barrier(F.try_parse_json(body))
    )
    # Variants do not allow duplicate keys, so number the field names of such bodies before parsing.
    root = F.coalesce(parsed, F.try_parse_json(number_field_names(body)))
    source = F.struct("response_id", requested_day(), parsed.isNull().alias("numbered"))
    nested_df = valid_df.select(
        source.alias("source"),
        F.lit(None).cast("string").alias("field_path"),
        root.alias("value"),
    )

    pass_results = []
    while True:
        values_df = nested_df.withColumn("json_type", F.lit(None).cast("string"))
        for _ in range(_LEVELS_PER_PASS):
            values_df = _flatten_one_level(values_df)
        counts_df = checkpoint(
            values_df.groupBy("source", "field_path", "json_type").agg(
                F.count("*").alias("n"), F.count("value").alias("n_unopened")
            )
        )
        pass_results.append(counts_df.filter("json_type IS NOT NULL"))
        if counts_df.filter("n_unopened > 0").isEmpty():
            break
        nested_df = checkpoint(values_df.filter("value IS NOT NULL"))
    by_field = reduce(DataFrame.union, pass_results).groupBy(
        "source.batch_day", "field_path", "json_type"
    )
    return by_field.agg(F.sum("n").alias("n_values"), F.count("*").alias("n_documents"))


def _flatten_one_level(df: DataFrame) -> DataFrame:
    """Explode each ``value`` into child rows, keeping the parent row with a null ``value``.

    Only children that are objects or arrays retain a ``value``.
    """
    path, value = F.col("field_path"), F.col("value")
    object_type = "map<string, variant>"
    array_type = "array<variant>"

    def build_node(field_path: Column, child: Column) -> Column:
        return F.struct(field_path.alias("field_path"), child.alias("value"))

    def build_field_node(field: Column) -> Column:
        original_key = F.when(
            F.col("source.numbered"), F.regexp_replace(field["key"], r"\A\d+ ", "")
        )
        return build_node(
            F.concat_ws(".", path, original_key.otherwise(field["key"])), field["value"]
        )

    children = F.coalesce(
        F.transform(F.map_entries(value.try_cast(object_type)), build_field_node),
        F.transform(
            value.try_cast(array_type),
            lambda x: build_node(F.concat(path, F.lit("[]")), x),
        ),
    )
    parent_and_children = F.array_prepend(
        children, build_node(path, F.lit(None).cast("variant"))
    )
    node = F.explode_outer(F.when(value.isNotNull(), parent_and_children)).alias(
        "member"
    )
    exploded_df = df.select("source", path, "json_type", node)

    child = F.col("member.value")
    scalar_types = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
    json_type = (
        F.when(child.isNull(), F.col("json_type"))
        .when(child.try_cast(object_type).isNotNull(), "object")
        .when(child.try_cast(array_type).isNotNull(), "array")
        .otherwise(
            F.coalesce(
                map_codes_to_labels(F.schema_of_variant(child), scalar_types),
                F.lit("number"),
            )
        )
    )
    typed_df = exploded_df.withColumn("json_type", json_type)
    return typed_df.select(
        "source",
        F.coalesce("member.field_path", path).alias("field_path"),
        "json_type",
        F.when(F.col("json_type").isin("object", "array"), child).alias("value"),
    )
