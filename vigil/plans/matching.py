"""Records that belong together although they are written differently, or that come twice.

* ``same_person_members`` compares members of one country and age by the pieces of their names.
* ``suggest_code_repairs`` looks for allowed codes near those that are not allowed.
* ``repeated_charges`` finds a customer's equal amounts within a day.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions import values as V
from vigil.operators.code_repair import nearest_codes
from vigil.operators.similarity import similar_pairs
from vigil.plans import customer_revenue as cr
from vigil.plans.dimensions import incremental_transaction_load, member_dimension_upsert
from vigil.session import materialize
from vigil.sources.files import read_table

#: Two names are alike if they share this percentage of all pieces that either has.
ALIKE_PERCENT = 65
#: Column of the transactions, lookup table and its column.
CODE_LOOKUPS = [("product_code", "valid_products", "code"), ("postal_code", "valid_postcodes", "postcode")]


@F.pandas_udf(T.StringType())
def without_accents(names: pd.Series) -> pd.Series:
    """Lower case, in canonical decomposition and without its combining marks."""
    return names.map(lambda name: "".join(c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.category(c).startswith("M")), na_action="ignore")


def name_pieces(name: Column) -> Column:
    """The distinct runs of three characters in a name's words, each word between two spaces."""
    words = F.filter(F.split(without_accents(name), r"[^\p{L}\p{Nd}]+"), lambda w: w != "")
    pieces = lambda w: F.transform(F.sequence(F.lit(1), F.length(w)), lambda i: F.substring(F.concat(F.lit(" "), w, F.lit(" ")), i, F.lit(3)))
    return F.array_sort(F.array_distinct(F.flatten(F.transform(words, pieces))))


def alike_members(members: DataFrame) -> DataFrame:
    """Members whose name is like that of others of the same country and age: how many, and the first of them.

    Members with the same pieces form one entry, so a very common name is compared once.
    """
    group = ["country_code", "age"]
    named = members.select("customer_id", *group, name_pieces(F.col("customer_name")).alias("items")).where((F.size("items") > 0) & F.col("country_code").isNotNull() & F.col("age").isNotNull())
    named = materialize(named, "name-pieces")
    entries = materialize(named.groupBy(*group, "items").agg(F.min("customer_id").alias("id"), F.count(F.lit(1)).alias("members")), "names")
    pairs = materialize(similar_pairs(entries, group, ALIKE_PERCENT), "similar-names")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    others = both.join(entries.select(F.col("id").alias("b"), "members"), "b").groupBy(F.col("a").alias("id")).agg(F.sum("members").alias("others"), F.min("b").alias("first_other"))
    found = entries.join(others, "id", "left").where((F.col("members") > 1) | F.col("others").isNotNull())
    matched = named.join(found, [*group, "items"])
    # The first member of an entry needs the second; all others have the first.
    second = matched.where(F.col("customer_id") != F.col("id")).groupBy("id").agg(F.min("customer_id").alias("second"))
    own = F.when(F.col("customer_id") == F.col("id"), F.col("second")).otherwise(F.col("id"))
    return matched.join(second, "id", "left").select(
        "customer_id",
        (F.col("members") - 1 + F.coalesce("others", F.lit(0))).alias("matches"),
        F.least(own, "first_other").alias("first_match"),
    )


def same_person_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members who are probably registered more than once under differently written names."""
    return alike_members(member_dimension_upsert(spark, data_dir))


def code_repairs(txn: DataFrame, column: str, codes: DataFrame) -> DataFrame:
    """Suggestions for the values of ``column`` that are missing from ``codes`` (code)."""
    codes = codes.where(F.col("code").isNotNull()).distinct()
    counts = txn.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("affected_rows"))
    unknown = materialize(counts.join(codes, F.col("value") == F.col("code"), "left_anti"), f"unknown-{column}")
    near = nearest_codes(unknown.select("value"), codes).join(unknown, "value")
    return near.select(F.lit(column).alias("field_name"), F.col("value").alias("field_value"), F.col("code").alias("suggestion"), "distance", "affected_rows")


def suggest_code_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest allowed codes for every product and postal code that is not allowed."""
    txn = cr.transactions(spark, data_dir)
    products, postcodes = [code_repairs(txn, column, read_table(spark, data_dir, table).select(F.col(key).alias("code"))) for column, table, key in CODE_LOOKUPS]
    return products.unionByName(postcodes)


def plain_amount(amount: Column) -> Column:
    """One text for each positive number, however it is written: without sign, outer zeros and spaces."""
    digits = F.regexp_replace(F.trim(amount), r"^\+?0*", "")
    return F.regexp_replace(digits, r"\.0*$|(\.[0-9]*[1-9])0+$", "$1")


def repeats_within_a_day(txn: DataFrame) -> DataFrame:
    """Transactions with an earlier one of the same customer, amount and currency in the 24 hours before.

    An earlier one within 24 hours arrived on the same day or the day before. So each day of a
    customer's equal charges is looked at alone, together with the last charge of the day before.
    """
    same = ["customer_id", "currency_code", "amount", "day"]
    positive = V.number_test("order_amount", txn.schema["order_amount"].dataType, lambda v: v > 0)
    charges = txn.where(positive & F.col("customer_id").isNotNull() & F.col("currency_code").isNotNull())
    charges = charges.select("txn_id", "customer_id", "currency_code", "order_amount", "ingested_at", plain_amount(F.col("order_amount")).alias("amount"), F.to_date("ingested_at").alias("day"))
    charges = materialize(charges, "charges")
    last = charges.groupBy(*same).agg(F.max(F.struct("ingested_at", "txn_id")).alias("last"))
    before = last.select("customer_id", "currency_code", "amount", F.date_add("day", 1).alias("day"), "last.*", F.lit(True).alias("context"))
    each = charges.withColumn("context", F.lit(False)).unionByName(before, allowMissingColumns=True)
    in_order = Window.partitionBy(*same).orderBy("ingested_at", "txn_id")
    found = each.withColumn("previous", F.lag(F.struct("txn_id", "ingested_at")).over(in_order)).where(~F.col("context"))
    found = found.where(F.col("ingested_at") <= F.col("previous.ingested_at") + F.expr("INTERVAL 24 HOURS"))
    seconds = F.expr("CAST(CAST(ingested_at - previous.ingested_at AS INTERVAL SECOND) AS DECIMAL(20, 6))")
    return found.select("txn_id", "customer_id", "order_amount", F.col("previous.txn_id").alias("previous_txn_id"), F.floor(seconds).cast("bigint").alias("seconds_between"))


def repeated_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions that probably charge a customer a second time."""
    return repeats_within_a_day(incremental_transaction_load(spark, data_dir))
