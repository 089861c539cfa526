"""Transaction feed: topic records parsed by a fixed schema, validated and quarantined.

Messages arrive as raw topic records (key and value bytes, topic, partition, offset). The
value is read as UTF-8 JSON with a declared schema; a message whose value is NULL, not a JSON
object, or has no integer ``txn_id`` is malformed: it gets one Validity violation on field
``value`` and goes no further. Well-formed messages are checked with the feed's rules and
quarantined by ``txn_id``; redelivered copies stay separate rows.

The same functions serve the batch job and each micro-batch of the streaming job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions import values as V
from vigil.operators.checks import LookupTables, checks_from_mapping, custom, flag_failures
from vigil.operators.dead_letter import dead_letter, violations_from_flags
from vigil.operators.quarantine import quarantine
from vigil.plans import customer_revenue as cr
from vigil.session import RunContext, Workspace, materialize
from vigil.sources.files import read_table

SOURCE_NAME = "feed"
RECORD_ID = "txn_id"

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("transaction_date", T.StringType()),
        T.StructField("order_amount", T.StringType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("currency_code", T.StringType()),
    ]
)
MESSAGE_FIELDS = [f.name for f in MESSAGE_SCHEMA.fields]

FEED_MAPPING = {
    "email": "Email Address",
    "transaction_date": "Transaction Date",
    "order_amount": "Order Amount",
    "product_code": "Product Code",
}

# An amount that was sent as a number, digit by digit. The name comes before the test for a
# backslash in front of it, as a pattern that starts with plain text is found much faster.
AMOUNT_DIGITS = r'"order_amount"(?<!\\"order_amount")\s*:\s*(-?[0-9][0-9.]*)\s*[,}]'
MALFORMED_DETAILS = "message value is not a JSON object with an integer txn_id"


def parse_messages(records: DataFrame) -> DataFrame:
    """Topic records with the value parsed: partition, offset, a ``__malformed`` flag, the
    raw value text of malformed messages and the message fields (NULL when absent)."""
    text = F.col("value").cast("string")
    # Read as the only element of an array, so that text after the object is an error.
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(MESSAGE_SCHEMA), strict)
    is_object = F.regexp_like(text, F.lit(r"(?s)^\s*\{.*\}\s*\z"))
    out = records.select(
        F.col("partition"),
        F.col("offset"),
        text.alias("__value"),
        parsed.alias("__messages"),
        is_object.alias("__is_object"),
        F.regexp_extract(text, AMOUNT_DIGITS, 1).alias("__digits"),
    )
    message = F.get("__messages", F.lit(0))
    malformed = (
        F.col("__value").isNull()
        | ~F.coalesce(F.col("__is_object"), F.lit(False))
        | ~F.coalesce(F.size("__messages") == 1, F.lit(False))
        | message["txn_id"].isNull()
    )
    # The reader would write a large number with an exponent and drop its last zeros.
    digits = F.col("__digits")
    fields = {name: message[name] for name in MESSAGE_FIELDS}
    fields["order_amount"] = F.when(digits.try_cast("double") == message["order_amount"].try_cast("double"), digits).otherwise(message["order_amount"])
    return out.select(
        "partition",
        "offset",
        F.when(malformed, F.col("__value")).alias("__value"),
        malformed.alias("__malformed"),
        *[value.alias(name) for name, value in fields.items()],
    )


def _violations_one_pass(frame: DataFrame, ctx: RunContext, lookups, carry: tuple[str, ...] = ()) -> DataFrame:
    """The malformed-message check and the feed's rules flagged on the same rows and exploded
    together, each rule gated on the message being well-formed, so the records are read once
    (a union of a malformed branch and a rules branch would read them twice)."""
    rules = checks_from_mapping(FEED_MAPPING)
    malformed = custom("value", "Validity", F.col("__malformed"), MALFORMED_DETAILS, value_column="__value")
    flagged, conditions = flag_failures(frame, rules + [malformed], ctx, lookups)
    gated = [~F.col("__malformed") & failed for failed in conditions[:-1]] + [conditions[-1]]
    return violations_from_flags(flagged, gated, rules + [malformed], SOURCE_NAME, RECORD_ID, ctx, carry)


def feed_violations(parsed: DataFrame, ctx: RunContext, lookups) -> DataFrame:
    """Malformed messages plus rule violations of the well-formed ones, in the dead-letter schema."""
    return dead_letter(_violations_one_pass(parsed, ctx, lookups))


def feed_violations_by_day(parsed: DataFrame, ctx: RunContext, lookups) -> DataFrame:
    """Feed violations with ``event_day``: the transaction date as a calendar day, NULL when
    it does not parse or the message is malformed."""
    frame = parsed.withColumn(
        "event_day",
        F.when(~F.col("__malformed"), V.parsed_date("transaction_date", T.StringType(), ctx.date_format)),
    )
    return _violations_one_pass(frame, ctx, lookups, ("event_day",))


def well_formed(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("__malformed")).select("partition", "offset", *MESSAGE_FIELDS)


def clean_messages(parsed: DataFrame, dl: DataFrame) -> DataFrame:
    return quarantine(well_formed(parsed), dl, SOURCE_NAME, RECORD_ID)


def last_messages(clean: DataFrame, *fields: str) -> DataFrame:
    """``fields`` of the last message of each transaction: the greatest offset, then partition."""
    newest = F.max_by(F.struct(*fields), F.struct("offset", "partition"))
    return clean.groupBy(RECORD_ID).agg(newest.alias("m")).select(RECORD_ID, "m.*")


def revenue_per_day(clean: DataFrame, ctx: RunContext) -> DataFrame:
    """Transactions and their amount per transaction day and currency, each transaction once."""
    once = last_messages(clean, "transaction_date", "currency_code", "order_amount")
    return (
        once.groupBy(V.parsed_date("transaction_date", T.StringType(), ctx.date_format).alias("event_day"), "currency_code")
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum(V.exact_amount("order_amount")).cast(V.MONEY).alias("amount"))
    )


def feed_lookups(spark: SparkSession, data_dir: str) -> LookupTables:
    return LookupTables({"valid_products": read_table(spark, data_dir, "valid_products")})


def run_feed_batch(records: DataFrame, ctx: RunContext, lookups, workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    """Validate one batch of records; the dead letter and the clean rows are written under
    ``workspace`` and returned as read back."""
    parsed = materialize(parse_messages(records), "feed-parsed")
    dl = feed_violations(parsed, ctx, lookups)
    dl_path = workspace.path("feed-dead-letter")
    dl.write.mode("overwrite").parquet(dl_path)
    written_dl = records.sparkSession.read.parquet(dl_path)
    clean_path = workspace.path("feed-clean")
    clean_messages(parsed, written_dl).write.mode("overwrite").parquet(clean_path)
    return written_dl, records.sparkSession.read.parquet(clean_path)


def feed_batch_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's records from the earliest offset, as landed in ``feed_messages.parquet``
    (the seven topic record columns), validated; returns the clean transactions."""
    records = read_table(spark, data_dir, "feed_messages")
    _, clean = run_feed_batch(records, cr.context(), feed_lookups(spark, data_dir), Workspace.create(spark, "feed"))
    return clean


def feed_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the feed per transaction day, field and check type, computed in batch
    over every landed record of ``feed_messages.parquet``.

    The batch counterpart of the streaming running counts: the same parsing, rules and
    ``event_day`` (NULL when the date does not parse or the message is malformed), with
    redelivered copies counted each time. Use it to backfill or audit the streaming counts
    from the landed topic. The count is a plain grouped aggregate, so Spark combines per
    partition before the shuffle and only one row per day, field and check leaves each task.
    """
    records = read_table(spark, data_dir, "feed_messages")
    parsed = parse_messages(records)
    violations = feed_violations_by_day(parsed, cr.context(), feed_lookups(spark, data_dir))
    return violations.groupBy("event_day", "field_name", "check_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("violations")
    )
