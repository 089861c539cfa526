"""Rule catalog: the checks each semantic type implies.

A rule is data: a kind of check, the check type it reports under, a message, and the kind's
arguments. A semantic type is an ordered list of rules that always starts with completeness.
Binding a rule to a column gives a :class:`vigil.operators.checks.Check`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

COMPLETENESS = "Completeness"
UNIQUENESS = "Uniqueness"
VALIDITY = "Validity"
TIMELINESS = "Timeliness"

# Kinds of check. Row-local kinds are decided from one row; "unique" needs a count per value
# over the whole table and "in_lookup" a join with a table of allowed values.
ROW_LOCAL_KINDS = frozenset(
    {
        "not_null",
        "contains",
        "min_length",
        "exact_length",
        "pattern",
        "positive",
        "at_least",
        "between",
        "not_future",
        "recent",
        "custom",
    }
)
KINDS = ROW_LOCAL_KINDS | {"unique", "in_lookup"}


@dataclass(frozen=True)
class Rule:
    kind: str
    check_type: str
    details: str
    args: tuple = field(default=())

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown check kind {self.kind!r}")


@dataclass(frozen=True)
class Lookup:
    """A table of allowed values, named as the job's ``lookups`` config names it."""

    table: str
    key: str


# Anchored patterns of the pattern rules. They end in \z because Java's $ also accepts a
# value that ends in a line break.
NAME_PATTERN = r"^[A-Za-z ]+\z"  # one or more ASCII letters or spaces
SSN_PATTERN = r"^[0-9]{3}-[0-9]{2}-[0-9]{4}\z"  # ddd-dd-dddd
ZIP_PATTERN = r"^[0-9]{5}\z"  # five digits
# Lower-case http, https or ftp and "://", one character that is neither whitespace nor one
# of / $ . ? #, then one character of any kind, then non-whitespace to the end.
URL_PATTERN = r"^(https?|ftp)://[^\s/$.?#][\s\S][^\s]*\z"

# Lookup tables the catalog refers to: table name and key column.
VALID_POSTCODES = Lookup("valid_postcodes", "postcode")
VALID_PRODUCTS = Lookup("valid_products", "code")
VALID_COUNTRIES = Lookup("valid_countries", "code")
VALID_CURRENCIES = Lookup("valid_currencies", "code")


def _required(type_name: str) -> Rule:
    return Rule("not_null", COMPLETENESS, f"{type_name} is missing")


def _unique(type_name: str) -> Rule:
    return Rule("unique", UNIQUENESS, f"{type_name} occurs in more than one row")


def _pack(type_name: str, *rules: Rule) -> tuple[Rule, ...]:
    return (_required(type_name),) + rules


# The 23 semantic types and what each requires besides a value being present. Type names,
# check types, bounds, lengths and lookup tables are those of the original rule catalog;
# the messages are ours and state what the predicate really tests.
SEMANTIC_TYPES: dict[str, tuple[Rule, ...]] = {
    "Customer ID": _pack("Customer ID", _unique("Customer ID")),
    "Email Address": _pack(
        "Email Address", Rule("contains", VALIDITY, "Email Address has no @", ("@",))
    ),
    "Phone Number": _pack(
        "Phone Number",
        Rule("min_length", VALIDITY, "Phone Number has fewer than 10 characters", (10,)),
    ),
    "Date of Birth": _pack(
        "Date of Birth",
        Rule("not_future", VALIDITY, "Date of Birth is not a valid date on or before the as-of date"),
    ),
    "Postal Code": _pack(
        "Postal Code",
        Rule("in_lookup", VALIDITY, "Postal Code is not in the list of valid postcodes", (VALID_POSTCODES,)),
    ),
    "Transaction Date": _pack(
        "Transaction Date",
        Rule("recent", TIMELINESS, "Transaction Date is not a valid date within one year of the as-of date", (12,)),
    ),
    "Order Amount": _pack(
        "Order Amount",
        Rule("positive", VALIDITY, "Order Amount is not a number above 0"),
    ),
    "Product Code": _pack(
        "Product Code",
        Rule("in_lookup", VALIDITY, "Product Code is not in the list of valid products", (VALID_PRODUCTS,)),
    ),
    "Account Number": _pack(
        "Account Number",
        _unique("Account Number"),
        Rule("exact_length", VALIDITY, "Account Number does not have exactly 10 characters", (10,)),
    ),
    "Customer Name": _pack(
        "Customer Name",
        Rule("pattern", VALIDITY, "Customer Name has characters other than ASCII letters and spaces", (NAME_PATTERN,)),
    ),
    "SSN": _pack(
        "SSN",
        _unique("SSN"),
        Rule("pattern", VALIDITY, "SSN is not in ddd-dd-dddd form", (SSN_PATTERN,)),
    ),
    "Salary": _pack(
        "Salary",
        Rule("at_least", VALIDITY, "Salary is not a number of 0 or more", (0,)),
    ),
    "Hire Date": _pack(
        "Hire Date",
        Rule("not_future", VALIDITY, "Hire Date is not a valid date on or before the as-of date"),
    ),
    "Country Code": _pack(
        "Country Code",
        Rule("in_lookup", VALIDITY, "Country Code is not in the list of valid countries", (VALID_COUNTRIES,)),
    ),
    "Product Price": _pack(
        "Product Price",
        Rule("at_least", VALIDITY, "Product Price is not a number of 0 or more", (0,)),
    ),
    "Quantity": _pack(
        "Quantity",
        Rule("at_least", VALIDITY, "Quantity is not a number of 1 or more", (1,)),
    ),
    "Website URL": _pack(
        "Website URL",
        Rule("pattern", VALIDITY, "Website URL is not an http, https or ftp address", (URL_PATTERN,)),
    ),
    "Age": _pack(
        "Age",
        Rule("between", VALIDITY, "Age is not a number from 0 to 120", (0, 120)),
    ),
    "ZIP Code": _pack(
        "ZIP Code",
        Rule("pattern", VALIDITY, "ZIP Code is not exactly five digits", (ZIP_PATTERN,)),
    ),
    "Employee ID": _pack("Employee ID", _unique("Employee ID")),
    "Invoice Number": _pack("Invoice Number", _unique("Invoice Number")),
    "Currency Code": _pack(
        "Currency Code",
        Rule("in_lookup", VALIDITY, "Currency Code is not in the list of valid currencies", (VALID_CURRENCIES,)),
    ),
    "Tax Rate": _pack(
        "Tax Rate",
        Rule("between", VALIDITY, "Tax Rate is not a number from 0 to 100", (0, 100)),
    ),
}

# Name tokens that stand for a semantic type although they are not words of its name.
TYPE_SYNONYMS: dict[str, str] = {
    "email": "Email Address",
    "phone": "Phone Number",
    "dob": "Date of Birth",
    "zip": "ZIP Code",
    "url": "Website URL",
    "website": "Website URL",
    "qty": "Quantity",
}


def rules_for(semantic_type: str) -> tuple[Rule, ...]:
    """Rules of a semantic type; a blank or unknown type has none."""
    return SEMANTIC_TYPES.get((semantic_type or "").strip(), ())
