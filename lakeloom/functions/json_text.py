"""Strict parsing of response bodies that should contain a single JSON array of objects.

By default, ``from_json`` accepts a bare object, single quotes, and trailing text after the first
value, so an error message or two concatenated pages would be treated as valid data.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from lakeloom.schemas import STRING, make_schema

# The parser continues after some syntax errors and reports them only in the corrupt-record column.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'


def _parse_object_array(body: Column, object_type: DataType) -> Column:
    """Parse the entire body as an array of objects, returning null if it is anything else.

    The body is wrapped as ``{"": [body], "<body hash>": []}``, so trailing text causes a syntax error
    or an extra element. Unbalanced brackets can close the wrapper early, but then the hash key is missing.
    """
    body_hash = F.xxhash64(body).cast("string")
    wrapped = F.concat(
        F.lit('{"wrapper":{"":['), body, F.lit('],"'), body_hash, F.lit('":[]}}')
    )
    schema = make_schema(
        wrapper=MapType(STRING, ArrayType(ArrayType(object_type))), damage=STRING
    )

    def unwrap(parsed: Column) -> Column:
        values = parsed["wrapper"][""]
        is_fully_parsed = (
            F.map_keys(parsed["wrapper"]) == F.array(F.lit(""), body_hash)
        ) & (F.size(values) == 1)
        return F.when(
            parsed["damage"].isNull()
            & is_fully_parsed
            & F.forall(values[0], F.isnotnull),
            values[0],
        )

    return F.transform(
        F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), unwrap
    )[0]


def _cast_field(value: Column, data_type: DataType) -> Column:
    """Cast a loosely typed field to its declared type, returning null if the cast fails."""
    if not isinstance(data_type, AtomicType):
        return F.from_json(value, data_type)
    cast_value = value.try_cast(data_type)
    if not isinstance(data_type, StringType):
        return cast_value
    number = value.try_cast("double")
    is_integral_double = F.when(
        F.schema_of_variant(value) == "DOUBLE", number == F.rint(number)
    )
    return F.when(
        is_integral_double, number.try_cast("decimal(38,0)").cast("string")
    ).otherwise(cast_value)


def parse_json_records(body: Column, schema: StructType) -> Column:
    """Parse the body into an array of ``schema`` structs, or null unless the entire body is an array of objects.

    A field with a type mismatch becomes null without invalidating its record. An integral number in a
    string field is formatted without a decimal part: ``7``, never ``7.0``.
    """
    permissive_schema = make_schema(
        **{
            f.name: VariantType() if isinstance(f.dataType, AtomicType) else STRING
            for f in schema
        }
    )
    return F.transform(
        _parse_object_array(body, permissive_schema),
        lambda record: F.struct(
            *[_cast_field(record[f.name], f.dataType).alias(f.name) for f in schema]
        ),
    )


def _infer_json_type(value: Column) -> Column:
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith("s"), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def json_field_types(body: Column) -> Column:
    """Return a ``(field_name, json_type)`` struct for each top-level field of each object in the body.

    The result is null unless the entire body is an array of objects. Duplicate keys use the last value.
    """
    # "7" and 7 are indistinguishable once parsed as strings, so prefix every JSON string with "s" first.
    prefixed_body = F.regexp_replace(body, _JSON_STRING_PATTERN, '"s$1"')

    def infer_field_types(record: Column) -> Column:
        reversed_keys = F.reverse(F.map_keys(record))
        deduplicated_entries = F.filter(
            F.reverse(F.map_entries(record)),
            lambda entry, i: F.array_position(reversed_keys, entry["key"]) == i + 1,
        )
        has_duplicate_keys = F.size(F.array_distinct(F.map_keys(record))) < F.size(
            record
        )
        return F.transform(
            F.when(has_duplicate_keys, deduplicated_entries).otherwise(
                F.map_entries(record)
            ),
            lambda entry: F.struct(
                F.substr(entry["key"], F.lit(2)).alias("field_name"),
                _infer_json_type(entry["value"]).alias("json_type"),
            ),
        )

    return F.flatten(
        F.transform(
            _parse_object_array(prefixed_body, MapType(STRING, STRING)),
            infer_field_types,
        )
    )
