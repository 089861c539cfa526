"""Feed violations from one pass: malformed messages get only their own violation and no day."""

import datetime as dt

from vigil.operators.checks import LookupTables
from vigil.plans import customer_revenue as cr
from vigil.plans import feed


def good(txn_id, email="a@b.com", date="15/06/2024", product="P1"):
    return (
        f'{{"txn_id": {txn_id}, "customer_id": "C1", "email": "{email}", '
        f'"transaction_date": "{date}", "order_amount": "10.5", '
        f'"product_code": "{product}", "currency_code": "USD"}}'
    )


def test_violations_by_day_keep_malformed_messages_apart(spark):
    # Made-up topic records for the test: valid, malformed, redelivered and odd messages.
    values = [
        good(1),
        "oops, not json",
        '{"customer_id": "C2", "email": "nobody", "transaction_date": "01/07/2024"}',
        good(4, email="nobody", date="01/07/2024"),
        None,
        good(4, email="nobody", date="01/07/2024"),
        good(7, date="2024-07-01", product="ZZ"),
    ]
    records = spark.createDataFrame(
        [(None, None if v is None else bytearray(v.encode()), "feed", 0, i) for i, v in enumerate(values)],
        "key binary, value binary, topic string, partition int, offset long",
    )
    lookups = LookupTables({"valid_products": spark.createDataFrame([("P1",)], "code string")})
    violations = feed.feed_violations_by_day(feed.parse_messages(records), cr.context(), lookups)
    counts = {
        (r["event_day"], r["field_name"], r["check_type"]): r["n"]
        for r in violations.groupBy("event_day", "field_name", "check_type").count().withColumnRenamed("count", "n").collect()
    }
    assert counts == {
        (None, "value", "Validity"): 3,
        (dt.date(2024, 7, 1), "email", "Validity"): 2,
        (None, "transaction_date", "Timeliness"): 1,
        (None, "product_code", "Validity"): 1,
    }
    malformed = violations.where("field_name = 'value'").select("details", "field_value").collect()
    assert {r["details"] for r in malformed} == {feed.MALFORMED_DETAILS}
    assert sorted((r["field_value"] for r in malformed), key=str) == sorted([values[1], values[2], None], key=str)


def test_only_malformed_messages_keep_their_text(spark):
    # Made-up topic records for the test: objects over several lines, quoted field names and text around objects.
    values = [
        '\n {"txn_id": 1,\n"order_amount" : 12300000000000000000.50}\r\n',
        r'{"txn_id": 2, "email": "\"order_amount\": 5,", "order_amount": 5.10}',
        r'{"txn_id": 3, "email": "x\"order_amount": 5, "order_amount": 5.10}',
        '{"txn_id": 4}\n}',
        '[{"txn_id": 5}]',
        None,
    ]
    records = spark.createDataFrame(
        [(None if v is None else bytearray(v.encode()), 0, i) for i, v in enumerate(values)],
        "value binary, partition int, offset long",
    )
    parsed = sorted(feed.parse_messages(records).collect(), key=lambda r: r.offset)
    assert [r["__malformed"] for r in parsed] == [False, False, True, True, True, True]
    assert [r["__value"] for r in parsed] == [None, None, *values[2:]]
    assert [r.order_amount for r in parsed[:2]] == ["12300000000000000000.50", "5.10"]
