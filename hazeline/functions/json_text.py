"""Strict validation and lightweight editing of JSON strings.

``from_json`` stops after the first value and ignores trailing content. To check that a string is
exactly one object, it is wrapped in an array and followed by a sentinel element. The sentinel is
parsed as the second element only if the object has no trailing content.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructType

from hazeline.schema import struct_of

# Field name for the wrapper and its sentinel element. Randomised so input data cannot spoof them.
_SENTINEL = f"_{secrets.token_hex(8)}"


def strict_options(non_finite: bool = False) -> dict[str, str]:
    """Return parser options for standard JSON; ``non_finite`` also allows NaN and Infinity."""
    return {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(non_finite).lower(),
    }


def parse_wrapped_json(
    text: Column, schema: StructType, non_finite: bool = False
) -> Column:
    """Wrap and parse JSON. Validate with ``fits_frame`` and extract with ``unwrap_object``."""
    element_schema = struct_of(schema, **{_SENTINEL: BooleanType()})
    return F.from_json(
        F.concat(
            F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":true}}]}}')
        ),
        struct_of(**{_SENTINEL: ArrayType(element_schema)}, _misfit=StringType()),
        {**strict_options(non_finite), "columnNameOfCorruptRecord": "_misfit"},
    )


def unwrap_object(frame: Column) -> Column:
    """Extract the parsed object from a ``parse_wrapped_json`` result."""
    return F.get(frame[_SENTINEL], 0)


def fits_frame(frame: Column) -> Column:
    """Check whether the wrapped input was exactly one object matching the schema's types."""
    has_sentinel = (F.size(frame[_SENTINEL]) == 2) & F.get(frame[_SENTINEL], 1)[
        _SENTINEL
    ]
    return (
        frame["_misfit"].isNull()
        & unwrap_object(frame).isNotNull()
        & has_sentinel.eqNullSafe(True)
    )


def is_json_object(text: Column, non_finite: bool = False) -> Column:
    """Check whether a string is exactly one well-formed JSON object; false for null."""
    return F.exists(
        F.array(parse_wrapped_json(text, StructType(), non_finite)), fits_frame
    )


def replace_line_breaks(text: Column) -> Column:
    """Replace line breaks with tabs, which are valid in exactly the same positions in JSON."""
    return F.replace(
        F.replace(text, F.lit("\n"), F.lit("\t")), F.lit("\r"), F.lit("\t")
    )


def append_json_field(
    json_object: Column, field_name: str, json_value: Column
) -> Column:
    """Append a field to a well-formed JSON object without reformatting the existing fields."""
    trailing_length = F.length(F.substring_index(json_object, "}", -1))
    prefix = F.left(json_object, F.length(json_object) - trailing_length - 1)
    separator = F.when(json_object.rlike(r"\A\s*\{\s*\}"), "").otherwise(",")
    return F.concat(
        prefix, separator, F.lit(f'"{field_name}":'), json_value, F.lit("}")
    )


def number_field_names(json_text: Column) -> Column:
    """Prefix each field name in well-formed JSON with an index and a space to make it unique."""
    tokens = F.regexp_extract_all(
        json_text, F.lit(r'"(?:[^"\\]++|\\.)*+"\s*+:?|[^"]++'), 0
    )

    def prefix_field_name(token: Column, index: Column) -> Column:
        prefixed_name = F.concat(
            F.lit('"'), index.cast("string"), F.lit(" "), F.substr(token, F.lit(2))
        )
        return F.when(
            token.startswith('"') & token.endswith(":"), prefixed_name
        ).otherwise(token)

    return F.array_join(F.transform(tokens, prefix_field_name), "")


def strip_inner_quotes(json_text: Column) -> Column:
    """Replace escaped quotes and backslashes in well-formed JSON with underscores.

    This prevents string values from being mistaken for JSON objects.
    """
    return F.regexp_replace(json_text, r'\\(?:\\|"|u0022)', "_")
