"""Table contracts: one declaration per table, from which every check is derived.

A contract lists the columns in storage order with their Spark type, whether
they are required, their maximum text length, the JSON type an insert row must
carry, which columns an insert supplies, and which parent table each foreign
key points to.  The validators, constraint checks, Avro record names and
parent-first load order all come from here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

INT32_MIN = -2147483648
INT32_MAX = 2147483647
MAX_TEXT = 255
NAMESPACE = "migration_tables"


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: T.DataType
    required: bool = False
    max_length: int | None = None
    json_kind: str | None = None  # "string" or "integer" for insert columns
    parent: str | None = None  # parent table for a foreign key


@dataclass(frozen=True)
class TableContract:
    name: str
    columns: tuple[ColumnSpec, ...]
    key: str = "id"
    record_name: str = ""

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def insert_columns(self) -> list[str]:
        """Columns an insert supplies: every column but the identity key."""
        return [c.name for c in self.columns if c.name != self.key]

    @property
    def insert_specs(self) -> list[ColumnSpec]:
        return [c for c in self.columns if c.name != self.key]

    @property
    def foreign_keys(self) -> dict[str, str]:
        return {c.name: c.parent for c in self.columns if c.parent}

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, c.name != self.key and not c.required)
                             for c in self.columns])

    def spec(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


DEPARTMENTS = TableContract(
    name="departments",
    record_name="Department",
    columns=(
        ColumnSpec("id", T.LongType(), required=True),
        ColumnSpec("department", T.StringType(), required=True, max_length=MAX_TEXT, json_kind="string"),
    ),
)

JOBS = TableContract(
    name="jobs",
    record_name="Job",
    columns=(
        ColumnSpec("id", T.LongType(), required=True),
        ColumnSpec("job", T.StringType(), required=True, max_length=MAX_TEXT, json_kind="string"),
    ),
)

HIRED_EMPLOYEES = TableContract(
    name="hired_employees",
    record_name="HiredEmployee",
    columns=(
        ColumnSpec("id", T.LongType(), required=True),
        ColumnSpec("name", T.StringType(), max_length=MAX_TEXT, json_kind="string"),
        ColumnSpec("datetime", T.StringType(), json_kind="string"),
        ColumnSpec("department_id", T.LongType(), json_kind="integer", parent="departments"),
        ColumnSpec("job_id", T.LongType(), json_kind="integer", parent="jobs"),
    ),
)

CONTRACTS: dict[str, TableContract] = {
    c.name: c for c in (DEPARTMENTS, JOBS, HIRED_EMPLOYEES)
}


def parent_first(names=None) -> list[str]:
    """Table names ordered so that every parent comes before its children."""
    names = list(names or CONTRACTS)
    ordered: list[str] = []

    def visit(name: str) -> None:
        if name in ordered:
            return
        for parent in CONTRACTS[name].foreign_keys.values():
            if parent in names:
                visit(parent)
        ordered.append(name)

    for name in names:
        visit(name)
    return ordered
