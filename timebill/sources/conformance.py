"""Schema check: every table and column the jobs read must exist.

Names compare ignoring case and extra columns are allowed. The check
looks only at schemas, so it costs no scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from timebill.sources import schemas

MISSING_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("column_name", T.StringType(), True),
])


def required_columns() -> list[tuple[str, str]]:
    """(table, top-level column) pairs the jobs read."""
    return [(table, f.name) for table, st in schemas.TABLES.items() for f in st.fields]


def missing_pairs(tables: Mapping[str, DataFrame | None]) -> list[tuple[str, str | None]]:
    """Required pairs absent from ``tables``; a missing table gives (table, None)."""
    present = {name.lower(): df for name, df in tables.items() if df is not None}
    missing: list[tuple[str, str | None]] = []
    for table, st in schemas.TABLES.items():
        df = present.get(table.lower())
        if df is None:
            missing.append((table, None))
            continue
        have = {c.lower() for c in df.columns}
        missing.extend((table, f.name) for f in st.fields if f.name.lower() not in have)
    return missing


def schema_conformance(spark: SparkSession, tables: Mapping[str, DataFrame | None]) -> DataFrame:
    """One row per required (table_name, column_name) that is absent."""
    return spark.createDataFrame(missing_pairs(tables), MISSING_SCHEMA)


class SchemaMismatch(ValueError):
    """Raised before posting when inputs lack required tables or columns."""


def require_conformance(tables: Mapping[str, DataFrame | None]) -> None:
    missing = missing_pairs(tables)
    if missing:
        listed = ", ".join(f"{t}.{c}" if c else t for t, c in missing)
        raise SchemaMismatch(f"inputs lack required tables or columns: {listed}")
