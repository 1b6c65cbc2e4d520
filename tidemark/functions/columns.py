"""Column helpers: lenient typing, localised numbers, sentinel dates and exact decimal rounding.

Everything here returns a ``Column`` made of built-in expressions, so it stays inside
whole-stage code generation and needs no Python on the executors.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinels for open validity bounds: dates for dimensions, timestamps for type-2 history.
START_DATE = _dt.date(1900, 1, 1)
OPEN_END_DATE = _dt.date(9999, 12, 31)
START_TS = _dt.datetime(1900, 1, 1, 0, 0, 0)
_EPOCH = _dt.datetime(1970, 1, 1)
OPEN_END_TS = _dt.datetime(9999, 12, 31, 23, 59, 59)

NBSP = "\u00a0"  # no-break space, the thousands separator of localised numbers
# Plain decimal text: optional sign, ASCII digits, optional fraction, optional exponent.
_DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Integer or fixed-point text, no exponent.
_FIXED_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and newlines too, unlike ``trim``)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_local_number(c: Column | str, dtype: str = "float") -> Column:
    """Read a number written with a decimal comma and no-break-space thousands separators.

    ``'1 200,5'`` becomes 1200.5 and ``'3,3'`` 3.3. Surrounding white space is ignored.
    Text that is not a number, or does not fit ``dtype`` as a finite value, gives NULL.
    """
    text = strip_spaces(F.regexp_replace(F.replace(_col(c), F.lit(NBSP), F.lit("")), ",", "."))
    value = F.when(text.rlike(_DECIMAL_TEXT), text.try_cast(dtype))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def lenient_bigint(c: Column | str) -> Column:
    """Type text as bigint the forgiving way: white space ignored, decimals truncated toward
    zero (``'7581.3'`` is 7581, ``'-12.9'`` is -12), and empty, junk or out-of-range text NULL."""
    text = strip_spaces(c)
    return F.when(text.rlike(_FIXED_TEXT), text.try_cast("decimal(38,10)").try_cast("bigint"))


def lenient_int(c: Column | str) -> Column:
    """Integer text within the 32-bit range after trimming white space, else NULL.

    Only an optional sign and ASCII digits qualify: ``' 42 '`` and ``'-0'`` do, ``'4.5'``,
    ``'1e3'`` and ``'2147483648'`` do not.
    """
    text = strip_spaces(c)
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("int"))


def valid_date_text(c: Column | str) -> Column:
    """True when the text is a real ``yyyy-MM-dd`` calendar date, NULL for NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), F.coalesce(lenient_date(c).isNotNull(), F.lit(False)))


def lenient_date(c: Column | str) -> Column:
    """A ``yyyy-MM-dd`` text as a date; anything else (``'1990-02-30'``, ``'2024-1-5'``) NULL."""
    c = _col(c)
    return F.when(c.rlike(_DATE_TEXT), F.try_to_timestamp(c, F.lit("yyyy-MM-dd")).cast("date"))


def fill_validity(c: Column | str, open_end: bool) -> Column:
    """Parse a validity bound; NULL becomes 1900-01-01 for a start and 9999-12-31 for an end."""
    return F.coalesce(lenient_date(c), F.lit(OPEN_END_DATE if open_end else START_DATE))


def inclusive_days(start: Column | str, end: Column | str) -> Column:
    """Length in days of an inclusive date range: ``end - start + 1``."""
    return F.datediff(_col(end), _col(start)) + F.lit(1)


def epoch_utc_date(c: Column | str) -> Column:
    """The UTC calendar date of epoch seconds, independent of the session time zone."""
    c = _col(c)
    return F.date_from_unix_date(((c - F.pmod(c, F.lit(86400))) / F.lit(86400)).cast("int"))


def ntz_literal(value: _dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal with exactly this wall-clock time (independent of the
    session and process time zones, unlike ``lit`` of a naive datetime)."""
    return F.expr(f"TIMESTAMP_NTZ'{value:%Y-%m-%d %H:%M:%S.%f}'")


def whole_seconds(c: Column | str) -> Column:
    """A ``timestamp_ntz`` rounded to the nearest whole second (halves up)."""
    epoch = ntz_literal(_EPOCH)
    micros = F.timestamp_diff("MICROSECOND", epoch, _col(c)) + F.lit(500_000)
    seconds = (micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)
    return F.timestamp_add("SECOND", seconds.cast("bigint"), epoch)


def changed(a: Column | str, b: Column | str) -> Column:
    """NULL-safe "value changed": NULL to NULL is unchanged, NULL to a value is a change."""
    return ~_col(a).eqNullSafe(_col(b))


def bucketize(c: Column | str, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """Label a number by thresholds: ``labels[i]`` for values below ``bounds[i]``, the last
    label at or above the last bound. NULL stays NULL.

    ``bucketize(salary, [5000, 10001], ["low", "medium", "high"])`` puts 4999 in low, 5000 and
    10000 in medium, and 10001 in high.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("need one more label than bounds")
    c = _col(c)
    expr = None
    for bound, label in zip(bounds, labels[:-1]):
        expr = F.when(c < F.lit(bound), F.lit(label)) if expr is None \
            else expr.when(c < F.lit(bound), F.lit(label))
    return expr.when(c.isNotNull(), F.lit(labels[-1])) if expr is not None \
        else F.when(c.isNotNull(), F.lit(labels[-1]))


def line_amount(price: Column | str, quantity: Column | str, scale: int = 2,
                precision: int = 15) -> Column:
    """``price x quantity`` rounded half away from zero to cents, as an exact decimal."""
    return F.round(_col(price) * _col(quantity), scale).cast(f"decimal({precision},{scale})")


def discounted_revenue(amount: Column | str, percent: Column | str, scale: int = 2,
                       precision: int = 15) -> Column:
    """``amount x (1 - percent / 100)`` rounded half away from zero, in exact decimals."""
    factor = F.lit(1) - _col(percent) / F.lit(100)
    return F.round(_col(amount) * factor, scale).cast(f"decimal({precision},{scale})")


def to_cents(c: Column | str, scale: int = 2) -> Column:
    """An exact decimal with ``scale`` places as a whole number of units (bigint).

    Sums of bigint stay in Spark's fast hash aggregation, where sums of wide decimals
    (precision above 18) fall back to sort-based aggregation; the result is exact, and an
    overflow raises under ANSI mode instead of wrapping.
    """
    return (_col(c) * F.lit(10 ** scale)).cast("bigint")


def from_cents(c: Column | str, scale: int = 2, precision: int = 15) -> Column:
    """The inverse of ``to_cents``: whole units back to ``decimal(precision, scale)``."""
    return (_col(c).cast("decimal(38,0)") / F.lit(10 ** scale)).cast(f"decimal({precision},{scale})")


def exact_ratio(num: Column | str, den: Column | str, scale: int = 4, precision: int = 15,
                input_scale: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, with no double rounding.

    Both inputs are integers or decimals with at most ``input_scale`` places. The quotient is
    formed in integer arithmetic, ``floor((2|n| 10^scale + |d|) / 2|d|)``, so it is exact at
    any size. NULL when either input is NULL or ``den`` is 0.
    """
    unit = F.lit(10 ** input_scale)
    n = (_col(num).cast(f"decimal(38,{input_scale})") * unit).cast("decimal(38,0)")
    d = (_col(den).cast(f"decimal(38,{input_scale})") * unit).cast("decimal(38,0)")
    d = F.when(d != 0, d)
    quotient = _floor_div(F.abs(n) * F.lit(2 * 10 ** scale) + F.abs(d), F.abs(d) * F.lit(2))
    signed = F.when((n < 0) != (d < 0), -quotient).otherwise(quotient)
    value = (signed / F.lit(10 ** scale)).cast(f"decimal({precision},{scale})")
    return value


def _floor_div(a: Column, b: Column) -> Column:
    """Exact ``floor(a / b)`` of non-negative whole decimals: subtracting the remainder first
    leaves an exact multiple, so the decimal division cannot round."""
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")
