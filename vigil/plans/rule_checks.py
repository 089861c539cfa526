"""One check or one semantic type's rule pack over one table, as dead-letter rows.

These are the building blocks of every job, run on their own: each function reads its table
from ``<data_dir>/<name>.parquet``, applies the check(s) with the run pinned to
``as_of = 2024-12-31``, ``run_id = 'r1'`` and ``run_time = 2025-01-01 00:00:00``, and
returns the violations in the dead-letter schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.operators import checks as C
from vigil.operators.checks import LookupTables
from vigil.operators.dead_letter import validate
from vigil.plans.customer_revenue import context
from vigil.plans.invoices import invoice_lines
from vigil.sources.files import read_table

# Where each table is validated: source name and record identifier.
SOURCES = {
    "txn_records": ("transactions", "txn_id"),
    "member_records": ("members", "customer_id"),
    "staff_records": ("staff", "employee_id"),
    "invoice_docs": ("invoices", "invoice_number"),
}


def run_checks(spark: SparkSession, data_dir: str, table: str, checks: list[C.Check],
               frame: DataFrame | None = None) -> DataFrame:
    source_name, record_id = SOURCES[table]
    lookup_names = {c.rule.args[0].table for c in checks if c.rule.kind == "in_lookup"}
    tables = LookupTables({n: read_table(spark, data_dir, n) for n in lookup_names})
    df = frame if frame is not None else read_table(spark, data_dir, table)
    return validate(df, source_name, record_id, context(), checks=checks, lookups=tables)


def _single(table: str, make_check):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return run_checks(spark, data_dir, table, [make_check()])

    return query


check_not_null = _single("txn_records", lambda: C.not_null("email"))
check_unique = _single("member_records", lambda: C.unique("customer_id"))
check_contains = _single("txn_records", lambda: C.contains("email", "@"))
check_min_length = _single("txn_records", lambda: C.min_length("phone", 10))
check_exact_length = _single("txn_records", lambda: C.exact_length("account_number", 10))
check_pattern = _single(
    "staff_records", lambda: C.pattern("ssn", r"^[0-9]{3}-[0-9]{2}-[0-9]{4}\z", "ssn is not in ddd-dd-dddd form")
)
check_positive = _single("txn_records", lambda: C.positive("order_amount"))
check_at_least = _single("staff_records", lambda: C.at_least("salary", 0))
check_between = _single("member_records", lambda: C.between("age", 0, 120))
check_not_future = _single("member_records", lambda: C.not_future("join_date"))
check_recent = _single("txn_records", lambda: C.recent("transaction_date", 12))
check_in_lookup = _single("txn_records", lambda: C.in_lookup("currency_code", "valid_currencies", "code"))

# A user's own check across two columns: the last purchase is before the member joined.
LAST_PURCHASE_BEFORE_JOIN = (
    r"last_purchase_date RLIKE '^[0-9]{2}/[0-9]{2}/[0-9]{4}\\z' "
    r"AND join_date RLIKE '^[0-9]{2}/[0-9]{2}/[0-9]{4}\\z' "
    "AND try_to_date(last_purchase_date, 'dd/MM/yyyy') < try_to_date(join_date, 'dd/MM/yyyy')"
)
check_custom = _single(
    "member_records",
    lambda: C.custom("last_purchase_date", "Validity", LAST_PURCHASE_BEFORE_JOIN,
                     "last purchase is before the member joined"),
)


def _pack(semantic_type: str, table: str, column: str):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        checks = C.checks_for(column, semantic_type)
        return run_checks(spark, data_dir, table, checks)

    query.__doc__ = f"Rules of {semantic_type} on {table}.{column}."
    return query


def _line_pack(semantic_type: str, field: str):
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        lines = invoice_lines(read_table(spark, data_dir, "invoice_docs"))
        checks = C.checks_for(field, semantic_type, field_name=f"lines.{field}")
        return run_checks(spark, data_dir, "invoice_docs", checks, frame=lines)

    query.__doc__ = f"Rules of {semantic_type} on every element's {field} of invoice_docs.lines."
    return query


rules_customer_id = _pack("Customer ID", "member_records", "customer_id")
rules_email_address = _pack("Email Address", "txn_records", "email")
rules_phone_number = _pack("Phone Number", "txn_records", "phone")
rules_date_of_birth = _pack("Date of Birth", "txn_records", "date_of_birth")
rules_postal_code = _pack("Postal Code", "txn_records", "postal_code")
rules_transaction_date = _pack("Transaction Date", "txn_records", "transaction_date")
rules_order_amount = _pack("Order Amount", "txn_records", "order_amount")
rules_product_code = _pack("Product Code", "txn_records", "product_code")
rules_account_number = _pack("Account Number", "txn_records", "account_number")
rules_customer_name = _pack("Customer Name", "member_records", "customer_name")
rules_ssn = _pack("SSN", "staff_records", "ssn")
rules_salary = _pack("Salary", "staff_records", "salary")
rules_hire_date = _pack("Hire Date", "staff_records", "hire_date")
rules_country_code = _pack("Country Code", "member_records", "country_code")
rules_product_price = _line_pack("Product Price", "unit_price")
rules_quantity = _pack("Quantity", "txn_records", "quantity")
rules_website_url = _pack("Website URL", "member_records", "website_url")
rules_age = _pack("Age", "staff_records", "age")
rules_zip_code = _pack("ZIP Code", "staff_records", "zip_code")
rules_employee_id = _pack("Employee ID", "staff_records", "employee_id")
rules_invoice_number = _pack("Invoice Number", "invoice_docs", "invoice_number")
rules_currency_code = _pack("Currency Code", "invoice_docs", "currency_code")
rules_tax_rate = _pack("Tax Rate", "invoice_docs", "tax_rate")
