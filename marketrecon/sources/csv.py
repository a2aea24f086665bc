"""Headered CSV exports read as text, exactly as written.

Every value stays a string with its padding; no type is guessed and no null token is
mapped (that is the loaders' job). An unquoted empty field is null and a quoted empty
field is the empty string. Columns bind by header name: the result's columns are
selected by name, so files whose columns come in another order read the same.

Spark takes the header of a folder's first file for all of its files, so every file of
one folder must share a column order; reading one that does not is an error. ``mode`` is
``FAILFAST`` to refuse lines with too many or too few fields. Quoted values spanning lines need
``multi_line=True``, which makes each file a single split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketrecon.errors import SchemaMismatchError, SourceReadError

# Spark's reader folds "unquoted empty" and "quoted empty" together unless the null
# marker differs from the empty value; this marker never occurs in real text.
_NULL_MARKER = "\u0000\u0001null\u0001\u0000"


def csv_reader_options(multi_line: bool = False, mode: str = "PERMISSIVE") -> dict[str, str]:
    return {
        "header": "true",
        "inferSchema": "false",
        "quote": '"',
        "escape": '"',
        "nullValue": _NULL_MARKER,
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "multiLine": "true" if multi_line else "false",
        "mode": mode,
        "enforceSchema": "false",
        "encoding": "UTF-8",
    }


def read_csv_export(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    name: str | None = None,
    multi_line: bool = False,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Read a headered CSV file or folder as text; ``columns`` are selected by name.

    A missing path raises SourceReadError naming it; a missing column raises
    SchemaMismatchError naming the source (``name``, default the path).
    """
    try:
        df = spark.read.options(**csv_reader_options(multi_line, mode)).csv(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise SourceReadError(path) from exc
        raise
    if columns is None:
        return df
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise SchemaMismatchError(name or path, missing)
    return df.select(*[F.col(f"`{c}`") for c in columns])
