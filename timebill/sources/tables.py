"""Readers for the billing tables."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from timebill.sources import schemas
from timebill.sources.conformance import require_conformance


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _as_stored(spark: SparkSession, base_dir: str, name: str) -> DataFrame | None:
    """A table with the schema of its files; None if there is no such table."""
    try:
        return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


@dataclass(frozen=True)
class BillingTables:
    """The inputs of a posting run, as lazy DataFrames."""

    time_groups: DataFrame
    cases: DataFrame
    case_roles: DataFrame
    actors: DataFrame
    persons: DataFrame
    price_entries: DataFrame
    discount_rules: DataFrame
    work_codes: DataFrame
    case_types: DataFrame
    categories: DataFrame
    price_lists: DataFrame
    currencies: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def load_tables(spark: SparkSession, base_dir: str, **overrides: DataFrame) -> BillingTables:
    """All billing tables of a folder; ``overrides`` replace single tables.

    Raises ``SchemaMismatch`` if a table or column is missing. The files' own schemas are checked, because reading
    with the declared schema would fill a missing column with NULL.
    """
    require_conformance({name: overrides[name] if name in overrides else _as_stored(spark, base_dir, name)
                         for name in schemas.TABLES})
    frames = {
        name: overrides[name] if name in overrides else read_table(spark, base_dir, name)
        for name in schemas.TABLES
    }
    return BillingTables(**frames)
