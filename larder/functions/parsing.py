"""Parse dates and numbers from strings. Malformed values become null instead of failing the job."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_FIRST = r"(\d\d?)\.(\d\d?)\.((?!0000)\d{4})"
_YEAR_FIRST = r"((?!0000)\d{4})(?<separator>[-/])(\d\d?)\k<separator>(\d\d?)"
# Unmatched groups are empty, so one replacement normalizes either format to year-month-day. Any
# other text matches the last alternative and becomes two dashes.
_ANY_DATE = rf"(?s)^ *(?:{_DAY_FIRST}|{_YEAR_FIRST})(?:[ T].*)?\z|^.*"
_ISO_REPLACEMENT = "$3$4-$2$6-$1$7"

_DECIMAL = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def parse_date(text: Column, other_formats: Sequence[str] = ()) -> Column:
    """Parse ``d.M.yyyy``, ``yyyy-M-d`` or ``yyyy/M/d``, falling back to the given Spark patterns.

    Dotted dates are always day first. Padding and a trailing time are stripped before parsing, so
    time zone conversion cannot shift the date.
    """
    parsed = F.regexp_replace(text, _ANY_DATE, _ISO_REPLACEMENT).try_cast("date")
    return F.coalesce(
        parsed, *(F.try_to_date(F.trim(text), fmt) for fmt in other_formats)
    )


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number. Unlike a cast, this rejects text such as ``2d`` or ``nan``."""
    return F.when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null.

    Adding zero normalizes -0.0 to 0.0, which streaming state would otherwise treat as distinct.
    """
    return F.when(F.abs(number) < float("inf"), number + 0.0)


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap a ``select`` or ``withColumn`` expression so downstream filters do not recompute it.

    Predicate pushdown moves a filter below the projection and inlines the expression at every
    reference, which triples the cost of a parsed column. Filters on a generator's output cannot be
    pushed down, so this emits the value through a single-row generator. Filters on other columns
    are still pushed down to the scan.
    """
    return F.explode(F.array(expr))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it.

    Spark does not eliminate common subexpressions inside lambdas, and it inlines aliases into
    pushed-down filters.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]
