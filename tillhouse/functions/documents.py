"""Lenient JSON parsing and field extraction.

Messages are parsed into Spark variants, which preserve numeric precision and unknown keys. Clients
quote numbers inconsistently, so accessors cast by value and return null when the cast fails.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegralType, StringType, StructType

from tillhouse.schemas import build_struct
from tillhouse.session import prepare

# Columns whose JSON key differs. Position keys are prefixed to avoid collisions with client keys.
JSON_KEYS = {"display_order": "order", "seq": "_seq", "slot": "_slot"}


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once. Spark would otherwise inline it into later filters."""
    return F.explode(F.array(expr))


def with_parsed_json(
    df: DataFrame, source: str = "message", enclosed: bool = False
) -> DataFrame:
    """Add `doc`: the `source` column parsed as a variant, or null unless it is one JSON object.

    If `enclosed`, the object stays at `$[0]` of an array, as unwrapping costs as much as parsing.
    """
    prepare(df.sparkSession)
    # Spark's parser ignores anything after the first value, so append a sentinel to detect that.
    # The sentinel is the hash of the input, so the input cannot contain it.
    sentinel = F.xxhash64(source).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), source, F.lit(","), sentinel, F.lit("]"))
    )
    parsed = F.col("_parsed")
    is_single_object = (get_raw_text(parsed, "$[1]") == sentinel) & is_object(
        parsed, "$[0]"
    )
    doc = parsed if enclosed else value(parsed, "$[0]")
    return (
        df.withColumn("_parsed", evaluate_once(wrapped))
        .withColumn("doc", evaluate_once(F.when(is_single_object, doc)))
        .drop("_parsed")
    )


def may_contain_names(*names: str, source: str = "message") -> Column:
    """Prefilter JSON without parsing it: a name can only appear literally or with escapes."""
    conditions = [F.col(source).contains(f'"{name}"') for name in names]
    return reduce(or_, conditions, F.col(source).contains("\\"))


def value(doc: Column, path: str) -> Column:
    """Return the variant at `path`, or null if the path is missing."""
    return F.try_variant_get(doc, path, "variant")


def is_present(variant: Column) -> Column:
    """Check whether a value exists and is not a JSON null."""
    return variant.isNotNull() & ~F.is_variant_null(variant)


def is_object(doc: Column, path: str) -> Column:
    """Check whether the value at `path` is an object, including an empty one."""
    return F.try_variant_get(doc, path, "struct<>").isNotNull()


def json_type(variant: Column) -> Column:
    """Return the JSON type without coercion: string, number, boolean, object, array or null."""
    type_name = F.substring_index(F.schema_of_variant(variant), "<", 1)
    return (
        F.when(
            type_name.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), F.lower(type_name)
        )
        .when(F.is_variant_null(variant), "null")
        .when(variant.isNotNull(), "number")
    )


def get_object_entries(doc: Column, path: str = "$") -> Column:
    """Return a JSON object as a map from key to variant, or null for any other type."""
    return F.try_variant_get(doc, path, "map<string,variant>")


def elements(doc: Column, path: str) -> Column:
    """Return a JSON array as an array of variants, or null for any other type."""
    return F.try_variant_get(doc, path, "array<variant>")


def get_raw_text(doc: Column, path: str = "$") -> Column:
    """Return a string unquoted, or any other non-null value as compact JSON."""
    return F.try_variant_get(doc, path, "string")


def to_plain_text(variant: Column) -> Column:
    """Like `get_raw_text`, but also convert scientific notation to a plain decimal."""
    raw_text = get_raw_text(variant)
    decimals = [
        raw_text.try_cast(f"decimal(38,{scale})").cast("variant")
        for scale in (37, 18, 0)
    ]
    decimal_text = get_raw_text(F.coalesce(*decimals))
    is_exact = decimal_text.try_cast("double") == raw_text.try_cast("double")
    return F.when(
        (F.schema_of_variant(variant) == "DOUBLE") & is_exact, decimal_text
    ).otherwise(raw_text)


def text(doc: Column, path: str) -> Column:
    """Return a scalar as a string, or null for objects and arrays."""
    return F.when(
        ~is_object(doc, path) & elements(doc, path).isNull(), get_raw_text(doc, path)
    )


def _parse_long(raw_text: Column) -> Column:
    return F.when(raw_text.rlike(r"\A-?\d+\z"), raw_text.try_cast("long"))


def get_integer(doc: Column, path: str) -> Column:
    """Return the integer at `path`, whether quoted or not."""
    return _parse_long(get_raw_text(doc, path))


def get_typed_value(doc: Column, path: str, kind: DataType) -> Column:
    """Return the scalar at `path`, cast to the Spark type `kind`."""
    if isinstance(kind, StringType):
        return text(doc, path)
    if isinstance(kind, IntegralType):
        return get_integer(doc, path).try_cast(kind)
    return get_raw_text(doc, path).try_cast(kind)


def with_json_fields(df: DataFrame, source: str, schema: StructType) -> DataFrame:
    """Add the fields of `schema`, parsed from a JSON record that needs no validation.

    When extracting many fields, this is several times faster than going through a variant.
    """
    parsed = evaluate_once(F.from_json(source, _to_wire_type(schema)))
    fields = _cast_fields_from_wire(F.col("_sent"), schema)
    return df.withColumn("_sent", parsed).select(*fields, *df.columns)


def _candidate_json_keys(name: str) -> list[str]:
    return [JSON_KEYS[name], name] if name in JSON_KEYS else [name]


def _to_wire_type(kind: DataType) -> DataType:
    """Return the type to pass to `from_json` for the target type `kind`.

    Integers are read as strings because they may be quoted. So are array elements, because a single
    element of the wrong type would make Spark's parser drop the fields after it.
    """
    if isinstance(kind, StructType):
        return build_struct(
            **{
                key: _to_wire_type(f.dataType)
                for f in kind
                for key in _candidate_json_keys(f.name)
            }
        )
    if isinstance(kind, ArrayType):
        return ArrayType(StringType())
    return StringType() if isinstance(kind, IntegralType) else kind


def _cast_from_wire(wire_value: Column, kind: DataType) -> Column:
    if _to_wire_type(kind) == kind:
        return wire_value
    if isinstance(kind, ArrayType):
        element_type = kind.elementType
        # With a single transform, Spark would re-parse each element on every field access.
        parsed = F.transform(
            wire_value, lambda item: F.from_json(item, _to_wire_type(element_type))
        )
        return F.transform(parsed, lambda item: _cast_from_wire(item, element_type))
    if isinstance(kind, StructType):
        return F.struct(*_cast_fields_from_wire(wire_value, kind))
    return _parse_long(wire_value).try_cast(kind)


def _cast_fields_from_wire(wire_struct: Column, schema: StructType) -> list[Column]:
    values = [
        F.coalesce(*[wire_struct[key] for key in _candidate_json_keys(field.name)])
        for field in schema
    ]
    return [
        _cast_from_wire(v, field.dataType).alias(field.name)
        for v, field in zip(values, schema)
    ]


def to_variant_map(**values: Column) -> Column:
    """Build a map from JSON key to variant out of named columns."""
    keys = [F.lit(JSON_KEYS.get(name, name)) for name in values]
    return F.map_from_arrays(
        F.array(*keys), F.array(*[v.cast("variant") for v in values.values()])
    )


def overlay(base: Column, overrides: Column) -> Column:
    """Merge two maps, with `overrides` taking precedence for keys present in both."""
    return F.map_zip_with(base, overrides, lambda _, old, new: F.coalesce(new, old))


def strip_braces(json_text: Column) -> Column:
    """Strip the outer braces from a compact JSON object."""
    return F.regexp_extract(json_text, r"(?s)\A\{(.*)\}\z", 1)
