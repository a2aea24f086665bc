"""CSV reading by header name, the schema check, and missing sources."""

from __future__ import annotations

import pytest

from marketrecon.errors import MultipleSchemaErrors, SchemaMismatchError, SourceReadError
from marketrecon.plans import loading
from marketrecon.sources.csv import read_csv_export
from marketrecon.sources.exports import ITEM_EXPORT, read_export
from marketrecon.sources.schema import check_required_columns, validate_sources


def test_csv_binds_by_name_and_keeps_values(spark, tmp_path):
    # Made-up rows: columns reversed, a quoted empty string, an unquoted null, padding.
    (tmp_path / "a.csv").write_text(
        'c,b,a\n"3","",\n" z\t","y""q","x"\n""," ","w"\n', encoding="utf-8"
    )
    rows = [tuple(r) for r in read_csv_export(spark, str(tmp_path), ["a", "b", "c"]).collect()]
    assert rows == [(None, "", "3"), ("x", 'y"q', " z\t"), ("w", " ", "")]


def test_csv_missing_path_names_it(spark, tmp_path):
    missing = str(tmp_path / "nope")
    with pytest.raises(SourceReadError, match="nope"):
        read_csv_export(spark, missing)


def test_csv_missing_column_names_source(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a\n"1"\n', encoding="utf-8")
    with pytest.raises(SchemaMismatchError, match="item_export.*b, c"):
        read_csv_export(spark, str(tmp_path), ["a", "b", "c"], name="item_export")


def test_schema_check_lists_every_missing_column(spark, sf001):
    items = read_export(spark, sf001, ITEM_EXPORT).drop("price", "freight_value")
    with pytest.raises(SchemaMismatchError) as err:
        check_required_columns(items, ITEM_EXPORT)
    assert err.value.missing == ("price", "freight_value")
    assert "item_export" in str(err.value)


def test_schema_check_reports_each_failing_source(spark, sf001):
    from marketrecon.plans.common import raw_exports

    raws = raw_exports(spark, sf001)
    raws["item_export"] = raws["item_export"].drop("price")
    raws["customer_export"] = raws["customer_export"].drop("customer_state")
    with pytest.raises(MultipleSchemaErrors) as err:
        validate_sources(raws)
    assert [e.source for e in err.value.errors] == ["item_export", "customer_export"]


def test_validate_schema_report(spark, sf001):
    rows = loading.validate_schema(spark, sf001).collect()
    assert len(rows) == 16 and all(r["present"] for r in rows)


def test_missing_export_is_an_error(spark, tmp_path):
    with pytest.raises(SourceReadError, match="order_export"):
        read_export(spark, str(tmp_path), "order_export")


def test_case_sensitive_column_names(spark, sf001):
    items = read_export(spark, sf001, ITEM_EXPORT).withColumnRenamed("price", "Price")
    with pytest.raises(SchemaMismatchError):
        check_required_columns(items, ITEM_EXPORT)


def test_work_dir_is_under_the_checkpoint_root(spark):
    from marketrecon.session import checkpoint_root, work_dir

    root = checkpoint_root(spark)
    a, b = work_dir(spark, "x"), work_dir(spark, "x")
    assert a.startswith(root) and b.startswith(root) and a != b


def test_load_source_checks_cleans_and_applies_extra_steps(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from marketrecon.plans.common import load_source
    from marketrecon.plans.loading import load_payments
    from marketrecon.sources.exports import PAYMENT_EXPORT

    out = load_source(spark, sf001, PAYMENT_EXPORT, [lambda df: df.where(F.col("payment_value") > 0)])
    assert out.count() == load_payments(spark, sf001).where("payment_value > 0").count()
    (tmp_path / "payment_export.csv").write_text("order_id,payment_value\no1,1\n", encoding="utf-8")
    with pytest.raises(SchemaMismatchError, match="payment_type"):
        load_source(spark, str(tmp_path), PAYMENT_EXPORT, fmt="csv")
