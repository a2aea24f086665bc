"""CSV files with headers of their own, and lines that are too long or too short."""

from __future__ import annotations

import gzip

import pytest

from marketrecon.errors import DamagedLineError, SchemaMismatchError, SourceReadError
from marketrecon.sources.deliveries import load_csv_deliveries


def _deliver(folder):
    # Made-up lines: reversed columns, quoted commas and quotes, a missing and an added value.
    (folder / "a b.csv").write_text('a,b,c\n1,"x,""y""",\n2,,"",extra\n3,z\n4,"p,q",r,\n,,,5\n', encoding="utf-8")
    (folder / "b.csv").write_text('c,"b",a\n"3"," é ",""\n', encoding="utf-8")
    with gzip.open(folder / "c.csv.gz", "wt", encoding="utf-8") as file:
        file.write("﻿a,b,c,d\n5,6,7,8\n")
    (folder / "empty.csv").write_text("")
    return str(folder)


def test_each_file_is_read_by_its_own_header(spark, tmp_path):
    (tmp_path / "in").mkdir()
    found = load_csv_deliveries(spark, _deliver(tmp_path / "in"), ["a", "b", "c"], str(tmp_path / "aside"))
    assert found.columns == ["a", "b", "c", "d"]
    assert {tuple(r) for r in found.collect()} == {
        ("1", 'x,"y"', None, None),
        ("3", "z", None, None),
        ("", " é ", "3", None),
        ("5", "6", "7", "8"),
    }
    aside = spark.read.parquet(str(tmp_path / "aside")).orderBy("line").collect()
    assert [(r.line, r["values"]) for r in aside] == [
        (",,,5", [None, None, None, "5"]),
        ('2,,"",extra', ["2", None, "", "extra"]),
        ('4,"p,q",r,', ["4", "p,q", "r", None]),
    ]
    assert all("a%20b.csv" in r.file for r in aside)
    # Which columns are selected makes no difference to what counts as damaged.
    assert found.select("a").count() == 4


def test_strict_mode_names_the_file(spark, tmp_path):
    with pytest.raises(DamagedLineError, match="a b.csv"):
        load_csv_deliveries(spark, _deliver(tmp_path), ["a"], strict=True)
    (tmp_path / "a b.csv").write_text("a\n1\n")
    assert load_csv_deliveries(spark, str(tmp_path), ["a"], strict=True).count() == 3


def test_missing_columns_and_folders_are_errors(spark, tmp_path):
    with pytest.raises(SchemaMismatchError, match="lines.*price"):
        load_csv_deliveries(spark, _deliver(tmp_path), ["a", "price"], name="lines")
    with pytest.raises(SourceReadError, match="nowhere"):
        load_csv_deliveries(spark, str(tmp_path / "nowhere"), ["a"])
