"""Reading and loading the exports of one input folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marketrecon.operators import quality
from marketrecon.operators.loaders import (
    LOADERS,
    load_customers,
    load_order_items,
    load_orders,
    load_payments,
    load_products,
)
from marketrecon.operators.reconcile import Reconciliation, reconcile
from marketrecon.session import materialize_all
from marketrecon.sources.exports import (
    CATEGORY_TRANSLATION,
    CUSTOMER_EXPORT,
    EXPORTS,
    ITEM_EXPORT,
    ORDER_EXPORT,
    PAYMENT_EXPORT,
    PRODUCT_EXPORT,
    ExportSpec,
    conform_export,
    csv_export_path,
    read_deliveries,
    read_export,
)
from marketrecon.sources.csv import read_csv_export
from marketrecon.sources.schema import check_required_columns


class Loaded:
    """The five cleaned sources of one input folder, each read and planned on first use."""

    def __init__(
        self, spark: SparkSession, input_dir: str, raws: dict[str, DataFrame] | None = None, deliveries: bool = False
    ):
        self._spark = spark
        self._read = read_deliveries if deliveries else read_export
        self._input_dir = input_dir
        self._raws = dict(raws or {})

    def raw(self, name: str) -> DataFrame:
        if name not in self._raws:
            self._raws[name] = self._read(self._spark, self._input_dir, name)
        return self._raws[name]

    @cached_property
    def orders(self) -> DataFrame:
        return load_orders(self.raw(ORDER_EXPORT.name))

    @cached_property
    def items(self) -> DataFrame:
        return load_order_items(self.raw(ITEM_EXPORT.name))

    @cached_property
    def payments(self) -> DataFrame:
        return load_payments(self.raw(PAYMENT_EXPORT.name))

    @cached_property
    def customers(self) -> DataFrame:
        return load_customers(self.raw(CUSTOMER_EXPORT.name))

    @cached_property
    def products(self) -> DataFrame:
        return load_products(self.raw(PRODUCT_EXPORT.name))


def raw_exports(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    """The five exports as stored, keyed by table name."""
    return {spec.name: read_export(spark, input_dir, spec) for spec in EXPORTS}


def load_frames(raws: dict[str, DataFrame], spark: SparkSession | None = None) -> Loaded:
    """Loaders over already-read exports."""
    any_df = next(iter(raws.values()))
    return Loaded(spark or any_df.sparkSession, "", raws)


def already_loaded(spark: SparkSession, frames: dict[str, DataFrame]) -> Loaded:
    """Cleaned sources that were written earlier, keyed by export name."""
    out = Loaded(spark, "")
    out.orders, out.items, out.payments, out.customers, out.products = (frames[spec.name] for spec in EXPORTS)
    return out


def load_all(spark: SparkSession, input_dir: str, deliveries: bool = False) -> Loaded:
    return Loaded(spark, input_dir, deliveries=deliveries)


def reconciliation(spark: SparkSession, input_dir: str, deliveries: bool = False) -> Reconciliation:
    s = load_all(spark, input_dir, deliveries)
    return reconcile(s.orders, s.items, s.payments, s.customers, s.products)


def reconciled(spark: SparkSession, input_dir: str) -> DataFrame:
    """The reconciled table of an input folder."""
    return reconciliation(spark, input_dir).reconciled


def counted_exports(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    """The exports with each row's number of copies, staged.

    Whole rows are shuffled once per export here; every figure then reads only its columns.
    """
    return materialize_all(quality.counted_exports(raw_exports(spark, input_dir), EXPORTS), "counted")


def translation(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_export(spark, input_dir, CATEGORY_TRANSLATION)


def load_source(
    spark: SparkSession,
    input_dir: str,
    spec: ExportSpec,
    extra_steps: Sequence[Callable[[DataFrame], DataFrame]] = (),
    fmt: str = "parquet",
) -> DataFrame:
    """Read, check and clean one export from its description.

    The export is read (Parquet ``<name>.parquet`` or CSV ``<name>.csv``), checked for
    its required columns before any row is read, cleaned by its loader, and then passed
    through ``extra_steps`` in order, each a DataFrame-to-DataFrame function: the place
    for a team's own rules on top of the standard recipe.
    """
    if fmt == "csv":
        raw = read_csv_export(spark, csv_export_path(input_dir, spec.name), name=spec.name)
        check_required_columns(raw, spec)
        raw = conform_export(raw, spec)
    else:
        raw = read_export(spark, input_dir, spec)
        check_required_columns(raw, spec)
    out = LOADERS[spec.name](raw)
    for step in extra_steps:
        out = out.transform(step)
    return out
