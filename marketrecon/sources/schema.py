"""Check that exports carry the columns reconciliation requires, before reading rows.

Only the schema is consulted (Parquet footers, a CSV header), so a failing check costs
no scan of the data. Extra columns are allowed; names compare case-sensitively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketrecon.errors import MultipleSchemaErrors, SchemaMismatchError
from marketrecon.sources.exports import EXPORTS, ExportSpec


def missing_columns(df: DataFrame, spec: ExportSpec) -> list[str]:
    """Required columns of ``spec`` that ``df`` lacks, in the order they are required."""
    present = set(df.columns)
    return [c for c in spec.required if c not in present]


def check_required_columns(df: DataFrame, spec: ExportSpec) -> None:
    """Raise SchemaMismatchError naming the source and all of its missing columns."""
    missing = missing_columns(df, spec)
    if missing:
        raise SchemaMismatchError(spec.name, missing)


def validate_sources(frames: dict[str, DataFrame], specs: tuple[ExportSpec, ...] = EXPORTS) -> None:
    """Check every source and raise one error per failing source, all at once."""
    errors = []
    for spec in specs:
        missing = missing_columns(frames[spec.name], spec)
        if missing:
            errors.append(SchemaMismatchError(spec.name, missing))
    if len(errors) == 1:
        raise errors[0]
    if errors:
        raise MultipleSchemaErrors(errors)


def schema_report(
    spark: SparkSession, frames: dict[str, DataFrame], specs: tuple[ExportSpec, ...] = EXPORTS
) -> DataFrame:
    """One row per (source, required column): whether the column is present."""
    rows = [
        (spec.name, col, col in set(frames[spec.name].columns))
        for spec in specs
        for col in spec.required
    ]
    schema = T.StructType(
        [
            T.StructField("source", T.StringType(), False),
            T.StructField("column_name", T.StringType(), False),
            T.StructField("present", T.BooleanType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)
