"""Row rules for JSON insert rows and CSV landing rows.

JSON rows are checked without coercion and every reason is collected, in a
fixed order: not an object (alone); missing keys; extra keys (``id`` counts as
extra); then, per expected column present, a wrong JSON type, and for the hire
time a bad format.  The reasons are one array expression per row built from
built-in functions, so validation runs in generated code with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirespark.contracts import CONTRACTS, TableContract
from hirespark.functions.datetimes import hire_time_from_parts_sql, hire_time_parts
from hirespark.functions.json_types import with_type_names


def field(entry: Column, name: str) -> Column:
    """The JSON value of key ``name`` as a variant: SQL null when absent, VOID for JSON null."""
    return F.try_variant_get(entry, f"$.{name}", "variant")


ROW_KEYS = ("name", "datetime", "department_id", "job_id", "job", "department")


def with_field_types(df: DataFrame, entry: str = "entry", raw: str = "raw") -> DataFrame:
    """Adds the entry's type name, its key list and, per known key, the JSON type of its value.

    Computing these once as columns keeps the per-table reason expressions
    small and evaluates each variant lookup a single time.
    """
    values = {"__ptype": F.col(entry)}
    values.update({f"__t_{k}": field(F.col(entry), k) for k in ROW_KEYS})
    out = with_type_names(df, values)
    # A variant drops a zero fraction, so numbers too wide for 64 bits are told apart by their text.
    out = out.withColumns({f"__t_{k}": F.expr(
        f"CASE WHEN __t_{k} = 'int' AND try_variant_get(`{entry}`, '$.{k}', 'bigint') IS NULL "
        f"AND get_json_object(`{raw}`, '$.{k}') RLIKE '[.eE]' THEN 'float' ELSE __t_{k} END") for k in ROW_KEYS})
    text = F.when(F.col("__t_datetime") == "str", F.try_variant_get(F.col(entry), "$.datetime", "string"))
    keep = [F.col(f"`{c}`") for c in out.columns]
    parts = out.select(*keep, hire_time_parts(text).alias("__dt_parts"),
                       F.json_object_keys(F.col(raw)).alias("__keys"))
    return parts.select(*keep, "__keys",
                        F.expr(hire_time_from_parts_sql("__dt_parts")).isNotNull().alias("__dt_ok"))


def row_reasons_sql(contract: TableContract) -> str:
    """SQL for the reason codes of one insert row of ``contract``'s table (empty when accepted).

    Reads the columns added by ``with_field_types``.
    """
    expected = "array(" + ", ".join(f"'{c}'" for c in contract.insert_columns) + ")"
    missing = f"array_sort(array_except({expected}, __keys))"
    extra = f"array_sort(array_except(__keys, {expected}))"
    parts = [
        f"CASE WHEN size({missing}) > 0 THEN concat('missing_keys:', array_join({missing}, ',')) END",
        f"CASE WHEN size({extra}) > 0 THEN concat('extra_keys:', array_join({extra}, ',')) END",
    ]
    for spec in contract.insert_specs:
        t = f"`__t_{spec.name}`"
        ok = f"{t} = 'str'" if spec.json_kind == "string" else f"{t} IN ('int', 'bool')"
        parts.append(f"CASE WHEN {t} IS NOT NULL AND NOT ({ok}) THEN concat('wrong_type:{spec.name}:', {t}) END")
        if spec.name == "datetime":
            parts.append(f"CASE WHEN {t} IS NOT NULL AND NOT __dt_ok THEN 'bad_format:datetime' END")
    return ("CASE WHEN __ptype IS NULL THEN CAST(array() AS ARRAY<STRING>) "
            "WHEN __ptype <> 'dict' THEN array(concat('not_object:', __ptype)) "
            f"ELSE array_compact(array({', '.join(parts)})) END")


def value_sql(name: str, kind: str, entry: str = "entry") -> str:
    """SQL for the accepted value of a key: text as written, integers (booleans as 1/0) as decimal(38,0)."""
    if kind == "string":
        return f"try_variant_get(`{entry}`, '$.{name}', 'string')"
    return (f"CASE WHEN `__t_{name}` = 'bool' THEN CAST(CAST(try_variant_get(`{entry}`, '$.{name}', 'boolean') AS INT) "
            f"AS DECIMAL(38,0)) ELSE try_variant_get(`{entry}`, '$.{name}', 'decimal(38,0)') END")


def add_reasons(entries: DataFrame, entry: str = "entry", raw: str = "raw", table_name: str = "table_name",
                values: bool = False) -> DataFrame:
    """Adds ``reasons`` for rows of any known table, chosen by the row's table name.

    With ``values`` it also adds one column per key of any table, holding the
    accepted rows' values.
    """
    typed = with_field_types(entries, entry, raw)
    branches = " ".join(f"WHEN `{table_name}` = '{name}' THEN {row_reasons_sql(contract)}"
                        for name, contract in CONTRACTS.items())
    kinds = {s.name: s.json_kind for c in CONTRACTS.values() for s in c.insert_specs}
    helper = {"__ptype", "__dt_ok", "__keys"} | {f"__t_{k}" for k in ROW_KEYS}
    kept = [F.col(f"`{c}`") for c in typed.columns if c not in helper]
    judged = typed.select(*(["*"] if values else kept), F.expr(f"CASE {branches} END").alias("reasons"))
    if not values:
        return judged
    return judged.select(*kept, "reasons", *[
        F.expr(f"CASE WHEN size(reasons) = 0 THEN {value_sql(k, kinds[k], entry)} END").alias(k) for k in ROW_KEYS])


def reason_code(reason: Column) -> Column:
    """Reason reduced to its code: 'wrong_type:job_id', 'bad_format:datetime', 'missing_keys', ..."""
    two = F.regexp_extract(reason, r"^([^:]+:[^:]+)", 1)
    return F.when(reason.startswith("wrong_type:") | reason.startswith("bad_format:"), two) \
        .otherwise(F.substring_index(reason, ":", 1))
