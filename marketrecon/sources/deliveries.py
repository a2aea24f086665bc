"""CSV exports delivered as many files, each with columns of its own and some damaged lines.

Every file's header says what its columns are. Files with equal headers are read together by one
scan with that schema, and the scans are joined by column name, so that an order of columns or a
column that only some files have is no concern of the reader's.

Spark marks lines whose number of values differs from the header. Those with fewer are kept, with
nulls for what is missing. Those with more can't be trusted: no value is known to be in its place.
They are set aside with their file and values, or refuse the whole load.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketrecon.errors import DamagedLineError, SchemaMismatchError, SourceReadError
from marketrecon.functions.text import sql_ident
from marketrecon.sources.csv import csv_reader_options
from marketrecon.sources.storage import first_line

_LINE, _FILE = "_damaged_line", "_damaged_file"
# A value after a comma: quoted, with inner quotes doubled, or bare.
_VALUE = r',("(?:[^"]|"")*"|[^,]*)'
_HEADER_READERS = 32


def _layouts(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path`` by the column names in their headers; empty files are left out.

    Only the first line of each file is read here, by many threads.
    """
    try:
        files = [unquote(f) for f in spark.read.schema("line string").text(path).inputFiles()]
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            raise SourceReadError(path) from exc
        raise
    with ThreadPoolExecutor(_HEADER_READERS) as readers:
        headers = list(readers.map(lambda file: first_line(spark, file), files))
    found: dict[tuple[str, ...], list[str]] = {}
    for file, header in zip(files, headers):
        if header:
            names = tuple(next(csv.reader([header.removeprefix("﻿")])))
            found.setdefault(names, []).append(file)
    return found


def _values() -> Column:
    """The values of a damaged line; a bare empty one is null."""
    bare = F.regexp_extract_all(F.concat(F.lit(","), F.col(_LINE)), F.lit(_VALUE), F.lit(1))
    return F.transform(
        bare,
        lambda v: F.when(
            F.startswith(v, F.lit('"')) & (F.length(v) > 1),
            F.replace(F.substring(v, F.lit(2), F.length(v) - 2), F.lit('""'), F.lit('"')),
        ).when(v != "", v),
    )


def _scan(spark: SparkSession, files: list[str], names: tuple[str, ...]) -> DataFrame:
    """Files of one layout as text, with each line of another length and the file it is in."""
    fields = [T.StructField(n, T.StringType()) for n in (*names, _LINE)]
    # Without column pruning, a line counts as damaged whichever columns a query selects.
    options = csv_reader_options() | {"columnNameOfCorruptRecord": _LINE, "columnPruning": "false"}
    rows = spark.read.schema(T.StructType(fields)).options(**options).csv(files)
    return rows.withColumn(_FILE, F.when(F.col(_LINE).isNotNull(), F.col("_metadata.file_path")))


def _over_long(names: tuple[str, ...]) -> Column:
    # Spark refuses queries that use the damaged line alone, so this names a column that can't be null.
    read = F.coalesce(F.col(sql_ident(names[0])), F.lit("")) != csv_reader_options()["nullValue"]
    return F.col(_LINE).isNotNull() & (F.size(_values()) > len(names)) & read


def load_csv_deliveries(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    quarantine: str | None = None,
    strict: bool = False,
    name: str | None = None,
) -> DataFrame:
    """All lines of the CSV files under ``path`` as text: ``columns``, then any further ones.

    Lines with more values than their header give no row. They are appended to the Parquet table
    ``quarantine`` (``file``, ``line``, ``values``), if one is named, before this function returns.
    With ``strict`` the first such line raises :class:`DamagedLineError`, which names its file, and
    nothing is returned or written. A column that no file has is an error, one that some lack is
    null in their rows.
    """
    layouts = _layouts(spark, path)
    known = {n for names in layouts for n in names}
    missing = [c for c in columns if c not in known]
    if missing:
        raise SchemaMismatchError(name or path, missing)
    scans = [(names, _scan(spark, files, names)) for names, files in layouts.items()]
    if strict or quarantine:
        damaged = reduce(
            DataFrame.unionByName,
            [
                rows.where(_over_long(names)).select(
                    F.col(_FILE).alias("file"), F.col(_LINE).alias("line"), _values().alias("values")
                )
                for names, rows in scans
            ],
        )
        if strict:
            if (found := damaged.first()) is not None:
                raise DamagedLineError(unquote(found.file), found.line)
        else:
            damaged.write.mode("append").parquet(quarantine)
    kept = [rows.where(~_over_long(names)).drop(_LINE, _FILE) for names, rows in scans]
    table = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), kept)
    return table.select(*columns, *[c for c in table.columns if c not in columns])
