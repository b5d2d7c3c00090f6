"""JSON value types of parsed (variant) values.

Insert rows arrive as JSON text and are checked without coercion, so the JSON
type of each value matters: ``"1"`` is a string, ``1.0`` a float, ``true`` a
boolean and ``null`` its own type.  A variant keeps these apart.  Its
``schema_of_variant`` names are mapped to the short type names used in reject
reasons (str, int, float, bool, null, list, dict) and to the JSON entry types
(object, array, string, number, boolean, null).

The mappings are SQL text over a named column: one parse builds the whole
expression, and the schema string is computed once in its own projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_type(value: Column) -> Column:
    """Variant type name as reported by ``schema_of_variant`` (null for SQL null)."""
    return F.schema_of_variant(value)


def type_name_sql(t: str) -> str:
    """SQL mapping the schema string in column ``t`` to a short type name.

    Integers too wide for 64 bits parse as DECIMAL(p,0) with p >= 19, while
    numbers written with a fraction or exponent parse as narrower decimals or
    doubles.
    """
    t = f"`{t}`"
    dec = f"split(substring({t}, 9, length({t}) - 9), ',')"
    wide_int = f"(try_cast(element_at({dec}, 1) AS INT) >= 19 AND element_at({dec}, 2) = '0')"
    return (f"CASE WHEN {t} IS NULL THEN NULL WHEN {t} = 'STRING' THEN 'str' WHEN {t} = 'BIGINT' THEN 'int' "
            f"WHEN {t} = 'BOOLEAN' THEN 'bool' WHEN {t} = 'VOID' THEN 'null' "
            f"WHEN startswith({t}, 'OBJECT') THEN 'dict' WHEN startswith({t}, 'ARRAY') THEN 'list' "
            f"WHEN startswith({t}, 'DECIMAL(') AND {wide_int} THEN 'int' "
            f"WHEN startswith({t}, 'DECIMAL') OR {t} IN ('DOUBLE', 'FLOAT') THEN 'float' ELSE lower({t}) END")


def entry_type_sql(name: str) -> str:
    """SQL mapping a short type name in column ``name`` to a JSON type."""
    n = f"`{name}`"
    return (f"CASE {n} WHEN 'dict' THEN 'object' WHEN 'list' THEN 'array' WHEN 'str' THEN 'string' "
            f"WHEN 'int' THEN 'number' WHEN 'float' THEN 'number' WHEN 'bool' THEN 'boolean' "
            f"WHEN 'null' THEN 'null' END")


def with_type_names(df: DataFrame, values: dict) -> DataFrame:
    """Adds one short type-name column per entry of ``values`` (output name -> variant)."""
    keep = [F.col(f"`{c}`") for c in df.columns]
    schemas = df.select(*keep, *[json_type(v).alias(f"{out}__schema") for out, v in values.items()])
    return schemas.select(*keep, *[F.expr(type_name_sql(f"{out}__schema")).alias(out) for out in values])


def with_type_name(df: DataFrame, value: Column, out: str) -> DataFrame:
    return with_type_names(df, {out: value})


def entry_type_of_name(name_column: str) -> Column:
    """JSON type (object, array, string, number, boolean, null) of the short type name in a column."""
    return F.expr(entry_type_sql(name_column))
