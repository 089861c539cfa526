"""User functions: register the functions a job config names, for checks and SQL steps.

A function is given either as a SQL body, registered as a SQL function that Catalyst inlines
(it runs in the JVM like any built-in), or as a Python callable, registered as an
Arrow-batched Python UDF. Python source text is executed only when the caller opts in.
Return types may be written as DDL (``int``), as type names (``IntegerType``) or as
``IntegerType()``; they are resolved without evaluating the text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TYPE_NAMES = {
    "StringType": "string",
    "IntegerType": "int",
    "LongType": "bigint",
    "ShortType": "smallint",
    "ByteType": "tinyint",
    "DoubleType": "double",
    "FloatType": "float",
    "BooleanType": "boolean",
    "DateType": "date",
    "TimestampType": "timestamp",
    "TimestampNTZType": "timestamp_ntz",
    "BinaryType": "binary",
}


def type_ddl(spec: str | T.DataType) -> str:
    """DDL text for ``IntegerType``, ``IntegerType()``, ``DecimalType(12, 2)``, a DataType or DDL."""
    if isinstance(spec, T.DataType):
        return spec.simpleString()
    text = spec.strip()
    m = re.fullmatch(r"DecimalType\(\s*(\d+)\s*,\s*(\d+)\s*\)", text)
    if m:
        return f"decimal({m.group(1)},{m.group(2)})"
    name = re.sub(r"\(\s*\)$", "", text)
    return _TYPE_NAMES.get(name, text)


def register_sql_function(spark: SparkSession, name: str, params: str, return_type, body: str) -> None:
    """``CREATE TEMPORARY FUNCTION name(params) RETURNS type RETURN body``."""
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"invalid function name {name!r}")
    rtype = type_ddl(return_type)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {rtype} RETURN {body}")


def register_python_function(spark: SparkSession, name: str, fn: Callable, return_type) -> None:
    """Register a scalar Python function, batched through Arrow."""
    spark.udf.register(name, F.udf(fn, type_ddl(return_type), useArrow=True))


def _compile_python(name: str, source: str) -> Callable:
    namespace: dict = {}
    exec(compile(source, f"<function {name}>", "exec"), namespace)
    if name not in namespace or not callable(namespace[name]):
        raise ValueError(f"the source of {name!r} does not define a function of that name")
    return namespace[name]


def register_functions(
    spark: SparkSession,
    functions: Iterable[Mapping] | None,
    allow_python_source: bool = False,
) -> list[str]:
    """Register every ``{name, function, return_type[, params]}`` entry; returns the names.

    ``function`` is a callable, a SQL body (with ``params`` such as ``"value STRING"``), or
    Python source text defining ``name`` when ``allow_python_source`` is set.
    """
    names = []
    for entry in functions or []:
        name = entry["name"]
        fn = entry["function"]
        rtype = entry.get("return_type", "string")
        if callable(fn):
            register_python_function(spark, name, fn, rtype)
        elif "params" in entry or entry.get("language") == "sql":
            register_sql_function(spark, name, entry.get("params", "value STRING"), rtype, fn)
        elif allow_python_source:
            register_python_function(spark, name, _compile_python(name, fn), rtype)
        else:
            raise ValueError(
                f"function {name!r} is Python source text; pass allow_python_source=True to run it, "
                "or give a callable or a SQL body with params"
            )
        names.append(name)
    return names


# The two functions of the example job, as SQL bodies: character count (0 for NULL or the
# empty string) and upper case (NULL for NULL or the empty string).
CUSTOM_LENGTH = {
    "name": "custom_length",
    "params": "value STRING",
    "function": "coalesce(char_length(value), 0)",
    "return_type": "int",
}
CUSTOM_UPPER = {
    "name": "custom_upper",
    "params": "value STRING",
    "function": "upper(nullif(value, ''))",
    "return_type": "string",
}


def custom_length(c: str | Column) -> Column:
    """Column form of ``custom_length``: number of characters, 0 for NULL or empty."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.char_length(c), F.lit(0))


def custom_upper(c: str | Column) -> Column:
    """Column form of ``custom_upper``: full Unicode upper case, NULL for NULL or empty."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.nullif(c, F.lit("")))
