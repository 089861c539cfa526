"""Invoice documents: header and line rules, quarantine by invoice, clean totals per currency.

Header fields are checked on the documents; line fields on one row per element of the
nested ``lines`` list, reported as ``lines.<field>`` against the line's invoice. An invoice
with any violation, in its header or in any line, is held back. Totals use higher-order
functions over each document's lines, so the documents are never exploded for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.operators.checks import LookupTables, checks_for
from vigil.operators.dead_letter import dead_letter, validate
from vigil.operators.quarantine import quarantine
from vigil.plans import customer_revenue as cr
from vigil.session import RunContext, materialize
from vigil.sources.files import read_table

# Declared schema of invoice documents, for readers that do not carry types (JSON, documents).
INVOICE_SCHEMA = T.StructType(
    [
        T.StructField("invoice_number", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("issued_at", T.TimestampNTZType()),
        T.StructField("currency_code", T.StringType()),
        T.StructField("tax_rate", T.DoubleType()),
        T.StructField(
            "lines",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("product_code", T.StringType()),
                        T.StructField("quantity", T.LongType()),
                        T.StructField("unit_price", T.DoubleType()),
                    ]
                )
            ),
        ),
        T.StructField("notes", T.StringType()),
    ]
)

SOURCE_NAME = "invoices"
RECORD_ID = "invoice_number"
HEADER_MAPPING = {"invoice_number": "Invoice Number", "currency_code": "Currency Code", "tax_rate": "Tax Rate"}
LINE_MAPPING = {"product_code": "Product Code", "quantity": "Quantity", "unit_price": "Product Price"}


def invoice_lines(invoices: DataFrame) -> DataFrame:
    """One row per element of ``lines`` with its invoice's number; NULL or empty lists give
    no rows."""
    return invoices.select(RECORD_ID, F.explode("lines").alias("line")).select(
        RECORD_ID,
        F.col("line.product_code").alias("product_code"),
        F.col("line.quantity").alias("quantity"),
        F.col("line.unit_price").alias("unit_price"),
    )


def line_checks():
    return [c for field, t in LINE_MAPPING.items() for c in checks_for(field, t, field_name=f"lines.{field}")]


def invoice_violations(invoices: DataFrame, ctx: RunContext, lookups) -> DataFrame:
    return dead_letter(
        validate(invoices, SOURCE_NAME, RECORD_ID, ctx, mapping=HEADER_MAPPING, lookups=lookups),
        validate(invoice_lines(invoices), SOURCE_NAME, RECORD_ID, ctx, checks=line_checks(), lookups=lookups),
    )


def net_amount() -> Column:
    """Quantity times unit price over all lines of a document; 0 without lines."""
    return F.coalesce(F.aggregate("lines", F.lit(0.0), lambda acc, x: acc + x["quantity"] * x["unit_price"]), F.lit(0.0))


def totals_per_currency(clean: DataFrame) -> DataFrame:
    line_gross = F.aggregate(
        "lines", F.lit(0.0),
        lambda acc, x: acc + x["quantity"] * x["unit_price"] * (F.lit(1.0) + F.col("tax_rate") / 100.0),
    )
    per_doc = clean.select(
        "currency_code",
        F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
        net_amount().alias("net"),
        F.coalesce(line_gross, F.lit(0.0)).alias("gross"),
    ).withColumn("n_lines", F.greatest(F.col("n_lines"), F.lit(0)))
    return per_doc.groupBy("currency_code").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("n_lines").cast("bigint").alias("lines"),
        F.sum("net").cast("double").alias("net_amount"),
        F.sum("gross").cast("double").alias("gross_amount"),
    )


def run_invoice_quality(invoices: DataFrame, ctx: RunContext, lookups) -> tuple[DataFrame, DataFrame]:
    """Dead letter (written once) and the clean invoices."""
    dl = materialize(invoice_violations(invoices, ctx, lookups), "invoice-dead-letter")
    return dl, quarantine(invoices, dl, SOURCE_NAME, RECORD_ID)


def invoice_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice documents as exported to ``invoice_docs.parquet``, validated; clean totals per currency."""
    invoices = read_table(spark, data_dir, "invoice_docs")
    lookups = LookupTables({n: read_table(spark, data_dir, n) for n in ("valid_currencies", "valid_products")})
    _, clean = run_invoice_quality(invoices, cr.context(), lookups)
    return totals_per_currency(clean)
