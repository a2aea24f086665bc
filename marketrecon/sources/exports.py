"""What each export holds, and how to read it.

Every data column of an export is text exactly as the exporter wrote it; only
``exported_at`` is typed. The descriptions below say which columns reconciliation needs,
which are keys, and which hold money, integers or dates, so the loaders can be driven
from them instead of hard-coding column lists in each step.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketrecon.errors import SourceReadError
from marketrecon.functions.dates import parse_timestamp


@dataclass(frozen=True)
class ExportSpec:
    """One export: its table name, columns in export order and the roles they play."""

    name: str
    columns: tuple[str, ...]
    required: tuple[str, ...]
    key: str | None = None
    money: tuple[str, ...] = field(default_factory=tuple)
    integers: tuple[str, ...] = field(default_factory=tuple)
    dates: tuple[str, ...] = field(default_factory=tuple)

    @property
    def text_columns(self) -> tuple[str, ...]:
        """Columns that stay text after typing (everything but numbers and exported_at)."""
        typed = set(self.money) | set(self.integers) | {"exported_at"}
        return tuple(c for c in self.columns if c not in typed)


ORDER_EXPORT = ExportSpec(
    name="order_export",
    columns=(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        "exported_at",
    ),
    required=("order_id", "customer_id", "order_status", "order_purchase_timestamp"),
    key="order_id",
    dates=("order_purchase_timestamp", "order_delivered_customer_date"),
)

ITEM_EXPORT = ExportSpec(
    name="item_export",
    columns=(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
        "exported_at",
    ),
    required=("order_id", "product_id", "price", "freight_value"),
    key="order_id",
    money=("price", "freight_value"),
    integers=("order_item_id",),
)

PAYMENT_EXPORT = ExportSpec(
    name="payment_export",
    columns=(
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
        "exported_at",
    ),
    required=("order_id", "payment_type", "payment_value"),
    key="order_id",
    money=("payment_value",),
    integers=("payment_sequential", "payment_installments"),
)

CUSTOMER_EXPORT = ExportSpec(
    name="customer_export",
    columns=(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
        "exported_at",
    ),
    required=("customer_id", "customer_city", "customer_state"),
    key="customer_id",
)

PRODUCT_EXPORT = ExportSpec(
    name="product_export",
    columns=(
        "product_id",
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        "exported_at",
    ),
    required=("product_id", "product_category_name"),
    key="product_id",
    integers=(
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
)

CATEGORY_TRANSLATION = ExportSpec(
    name="category_translation",
    columns=("product_category_name", "product_category_name_english"),
    required=("product_category_name", "product_category_name_english"),
    key="product_category_name",
)

# The five exports reconciliation reads, in load order.
EXPORTS: tuple[ExportSpec, ...] = (
    ORDER_EXPORT,
    ITEM_EXPORT,
    PAYMENT_EXPORT,
    CUSTOMER_EXPORT,
    PRODUCT_EXPORT,
)


def export_path(input_dir: str, name: str) -> str:
    """Location of a Parquet export inside an input folder."""
    return f"{input_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Read a table, turning a missing path into a SourceReadError that names it."""
    try:
        return spark.read.format(fmt).options(**options).load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise SourceReadError(path) from exc
        raise


def read_export(spark: SparkSession, input_dir: str, spec: ExportSpec | str) -> DataFrame:
    """Read one export from its Parquet copy in ``input_dir``."""
    name = spec.name if isinstance(spec, ExportSpec) else spec
    return read_table(spark, export_path(input_dir, name))


def read_deliveries(spark: SparkSession, input_dir: str, spec: ExportSpec | str) -> DataFrame:
    """Read an export that came in several deliveries, each with columns of its own.

    Files may lie in subfolders. The result has every column of any of them, null where a
    delivery lacks it; Spark reads the schema of every file for this.
    """
    name = spec.name if isinstance(spec, ExportSpec) else spec
    return read_table(spark, export_path(input_dir, name), mergeSchema="true", recursiveFileLookup="true")


def csv_export_path(input_dir: str, name: str) -> str:
    """Location of a CSV export (a file or a folder of files) inside an input folder."""
    return f"{input_dir.rstrip('/')}/{name}.csv"


def conform_export(df: DataFrame, spec: ExportSpec) -> DataFrame:
    """An export read from text brought to its stored shape.

    Columns the description knows but the file lacks are added as nulls, and a text
    ``exported_at`` becomes ``timestamp_ntz`` (unparseable text is null). Required
    columns are checked before this step, so only optional columns are ever added.
    """
    out = df
    for c in spec.columns:
        if c not in out.columns:
            kind = T.TimestampNTZType() if c == "exported_at" else T.StringType()
            out = out.withColumn(c, F.lit(None).cast(kind))
    if isinstance(out.schema["exported_at"].dataType, T.StringType):
        out = out.withColumn("exported_at", parse_timestamp("exported_at"))
    extra = [c for c in out.columns if c not in spec.columns]
    return out.select(*spec.columns, *extra)
