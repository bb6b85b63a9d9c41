"""Scalar column expressions shared by the models.

Every function returns a native Spark ``Column`` so the expressions stay inside
whole-stage code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bounds (exclusive) of the customer age bands and their labels, in order.
# Ages below 18, negative ages included, fall in the first band; 65 and over in the last.
AGE_BANDS = [(18, "00-17"), (25, "18-24"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64")]
OLDEST_BAND = "65+"
UNKNOWN_BAND = "Unknown"

# Separator between the parts of a hashed surrogate key.
KEY_SEPARATOR = "|"


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: _dt.date | str | Column) -> Column:
    """A valuation date as a DATE literal (or an existing column)."""
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, _dt.datetime):
        value = value.date()
    if isinstance(value, _dt.date):
        return F.lit(value)
    return F.lit(str(value)).cast("date")


def surrogate_key(*parts: Column | str) -> Column:
    """Lower-case hex MD5 of the parts joined by ``|``; a NULL part counts as the empty string."""
    cleaned = [F.coalesce(col_or_name(p).cast("string"), F.lit("")) for p in parts]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *cleaned))


def product_key(code: Column | str, variant: Column | str) -> Column:
    """Product key as a fact sees it: the dimension key when code and variant are both set.

    The product dimension holds every (code, variant) pair of the current policies, so
    looking a policy's pair up in it always succeeds unless a part is NULL (an equi-join
    never matches NULL). The key is therefore computed directly, with no join.
    """
    code, variant = col_or_name(code), col_or_name(variant)
    return F.when(code.isNotNull() & variant.isNotNull(), surrogate_key(code, variant))


def age_years(birth: Column | str, as_of) -> Column:
    """Difference of calendar years between the valuation date and the birth date."""
    return (F.year(as_date(as_of)) - F.year(col_or_name(birth))).cast("long")


def age_group(age: Column | str) -> Column:
    """Age band label for an age in years; ``Unknown`` when the age is NULL."""
    age = col_or_name(age)
    expr = F.when(age.isNull(), F.lit(UNKNOWN_BAND))
    for upper, label in AGE_BANDS:
        expr = expr.when(age < upper, F.lit(label))
    return expr.otherwise(F.lit(OLDEST_BAND))


def term_days(start: Column | str, end: Column | str) -> Column:
    """Days of a coverage term counting both ends (may be zero or negative)."""
    return (F.datediff(col_or_name(end), col_or_name(start)) + 1).cast("long")


def coverage_days(start: Column | str, end: Column | str) -> Column:
    """Term length in days as a double, NULL when the term has zero length or a date is NULL."""
    days = term_days(start, end)
    return F.when(days != 0, days.cast("double"))


def elapsed_days(start: Column | str, end: Column | str, as_of) -> Column:
    """Days of the term elapsed at the valuation date; the first matching case wins.

    Before the start: 0. On or after the end: the whole term (even when zero or negative).
    Otherwise the days from the start to the valuation date, both included.
    """
    start, end, d = col_or_name(start), col_or_name(end), as_date(as_of)
    return (
        F.when(d < start, F.lit(0).cast("long"))
        .when(d >= end, term_days(start, end))
        .otherwise((F.datediff(d, start) + 1).cast("long"))
    )


def round_half_away(x: Column, places: int) -> Column:
    """Round a double to ``places`` decimals, halves away from zero, by scaling to a whole number.

    Scaling first and rounding the scaled value reproduces how the reporting models round
    binary doubles (``round(x * 100) / 100``) rather than rounding the decimal expansion.
    """
    scale = float(10**places)
    return F.round(x * F.lit(scale), 0) / F.lit(scale)


def earned_premium(written: Column | str, elapsed: Column | str, total: Column | str) -> Column:
    """Written premium times elapsed days (exact decimal) over total days, as a double to cents.

    NULL when any input is NULL or the total is NULL (a zero-length term).
    """
    exact = (col_or_name(written) * col_or_name(elapsed)).cast("double")
    return round_half_away(F.try_divide(exact, col_or_name(total)), 2)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Unrounded double ratio, NULL when the denominator is zero or NULL."""
    num = col_or_name(numerator).cast("double")
    den = col_or_name(denominator).cast("double")
    return F.when(den != 0, num / den)


def month_end(d: Column | str) -> Column:
    return F.last_day(col_or_name(d))


def month_start(d: Column | str) -> Column:
    return F.trunc(col_or_name(d), "month")


def ntz_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp, read off its fields.

    Built from the calendar date and the time of day, so no session time zone (and no
    daylight-saving shift) enters the arithmetic.
    """
    t = col_or_name(ts)
    days = F.datediff(t.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.extract(F.lit("SECOND"), t)
    return (
        days * F.lit(86_400_000_000)
        + F.hour(t).cast("long") * F.lit(3_600_000_000)
        + F.minute(t).cast("long") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("long")
    )


def gap_days(ts: Column | str, next_ts: Column | str) -> Column:
    """Elapsed time between two zone-less timestamps in fractional 86,400-second days."""
    micros = ntz_micros(next_ts) - ntz_micros(ts)
    return micros.cast("double") / F.lit(86_400_000_000.0)


def ntz_hour_start(ts: Column | str) -> Column:
    """The zone-less timestamp truncated to its hour, without passing through a time zone."""
    t = col_or_name(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    seconds = F.unix_seconds(col_or_name(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def money_sum(c: Column | str) -> Column:
    """Exact sum of money as decimal(38,2); doubles already rounded to cents are cast first."""
    return F.sum(col_or_name(c).cast("decimal(18,2)")).cast("decimal(38,2)")


def zero_if_null(c: Column | str, dtype: str = "decimal(38,2)") -> Column:
    return F.coalesce(col_or_name(c), F.lit(0).cast(dtype))
