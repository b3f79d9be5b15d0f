"""SQL types supported by the catalog, and strict casts to them.

Spark's built-in casts are too lenient for schema enforcement: they ignore string length, truncate
12.5 to an integer, and accept ``y`` as a boolean and ``2025`` as a date. These expressions
return null for any invalid value, whether or not the session is in ANSI mode.
They are built as SQL strings because a wide table needs hundreds of them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tideline.functions.times import (
    DATE_PATTERN,
    TIME_PATTERN,
    to_utc_sql,
    parse_instant_sql,
)

# SQL type names and their PostgreSQL aliases.
_BOUNDED_STRING_TYPES = {"VARCHAR", "CHARACTER VARYING", "CHAR", "CHARACTER", "BPCHAR"}
_DECIMAL_TYPES = {"NUMERIC", "DECIMAL"}
_SIMPLE_TYPES = {
    "SMALLINT": ShortType(),
    "INT2": ShortType(),
    "INTEGER": IntegerType(),
    "INT": IntegerType(),
    "INT4": IntegerType(),
    "BIGINT": LongType(),
    "INT8": LongType(),
    "REAL": FloatType(),
    "FLOAT4": FloatType(),
    "DOUBLE PRECISION": DoubleType(),
    "DOUBLE": DoubleType(),
    "FLOAT8": DoubleType(),
    "BOOLEAN": BooleanType(),
    "BOOL": BooleanType(),
    "DATE": DateType(),
    "BYTEA": BinaryType(),
}
_DEFAULT_DECIMAL_TYPE = DecimalType(38, 18)

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_NUMBER_PATTERN = r"[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?"


@dataclass(frozen=True)
class DeclaredType:
    """A Spark type and, for VARCHAR(n) and CHAR(n), its maximum length in code points."""

    spark_type: DataType
    max_length: int | None = None

    @classmethod
    def parse(cls, declaration: str | None) -> DeclaredType:
        """Parse a SQL type such as ``NUMERIC(18,2)``. Types that Spark lacks, like UUID, map to strings."""
        type_str = (declaration or "TEXT").upper()
        type_name = " ".join(re.sub(r"\(.*\)", " ", type_str).split())
        type_params = [int(param) for param in re.findall(r"[(,]\s*(\d+)", type_str)]
        if type_name in _BOUNDED_STRING_TYPES:
            return cls(StringType(), type_params[0] if type_params else None)
        if type_name in _DECIMAL_TYPES:
            return cls(
                DecimalType(*type_params) if type_params else _DEFAULT_DECIMAL_TYPE
            )
        if type_name.startswith("TIMESTAMP"):
            return cls(TimestampNTZType())
        return cls(_SIMPLE_TYPES.get(type_name, StringType()))

    @property
    def is_text(self) -> bool:
        return isinstance(self.spark_type, StringType)

    def read_sql(self, expr: str, source_type: DataType) -> str:
        """Return SQL that casts ``expr`` from ``source_type`` to this type, yielding null for invalid values."""
        if self.is_text:
            text = f"CAST({expr} AS STRING)"
            return (
                text
                if self.max_length is None
                else f"IF(length({text}) <= {self.max_length}, {text}, NULL)"
            )
        if source_type == self.spark_type:
            return expr
        if isinstance(source_type, StringType):
            return self._parse_sql(f"trim({expr})")
        if isinstance(source_type, TimestampType):
            expr = to_utc_sql(expr)
        if isinstance(source_type, FractionalType) and isinstance(
            self.spark_type, IntegralType
        ):
            return f"IF({expr} % 1 = 0, {self._cast_sql(expr)}, NULL)"
        return self._cast_sql(expr)

    def _cast_sql(self, expr: str) -> str:
        return f"try_cast({expr} AS {self.spark_type.simpleString()})"

    def _parse_sql(self, expr: str) -> str:
        def cast_if_matches(pattern: str, cast_expr: str = self._cast_sql(expr)) -> str:
            return rf"IF({expr} RLIKE r'\A{pattern}\z', {cast_expr}, NULL)"

        match self.spark_type:
            case IntegralType():
                return cast_if_matches(_INTEGER_PATTERN)
            case DecimalType():
                # Range-check extreme exponents as doubles: rescaling 1e-999999999 exactly would take hours.
                magnitude = f"abs(try_cast({expr} AS DOUBLE))"
                bounded_expr = f"CASE WHEN {magnitude} < 1e-40 THEN '0' WHEN {magnitude} < 1e39 THEN {expr} END"
                safe_expr = f"IF(contains({expr}, 'e') OR contains({expr}, 'E'), {bounded_expr}, {expr})"
                return cast_if_matches(_NUMBER_PATTERN, self._cast_sql(safe_expr))
            case BooleanType():
                return cast_if_matches("(?i:true|false)")
            case DateType():
                return cast_if_matches(DATE_PATTERN)
            case TimestampNTZType():
                return f"coalesce({cast_if_matches(f'{DATE_PATTERN}([T ]{TIME_PATTERN})?')}, {parse_instant_sql(expr)})"
        return self._cast_sql(expr)


def to_catalog_type(spark_type: DataType) -> str:
    """Return the catalog type name for a Spark type."""
    if isinstance(spark_type, DecimalType):
        return f"NUMERIC({spark_type.precision},{spark_type.scale})"
    if isinstance(spark_type, (TimestampType, TimestampNTZType)):
        return "TIMESTAMP"
    if isinstance(spark_type, ByteType):
        return "SMALLINT"
    return next(
        (name for name, data_type in _SIMPLE_TYPES.items() if data_type == spark_type),
        "TEXT",
    )
