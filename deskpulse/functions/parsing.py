"""Column expressions that turn landed text into typed values.

Feeds land as text exactly as the source systems sent them: padded ids, several
date spellings, numbers with units or exponents. Every helper here is a pure
``Column -> Column`` function built from Spark SQL built-ins, so the whole
parse stays inside whole-stage generated code and never calls into Python.

Patterns are checked with a regular expression before any cast, which makes the
accepted spellings explicit instead of depending on how lenient a cast is.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings of landed text.
DIGITS = r"^[0-9]+$"
SIGNED_DIGITS = r"^-?[0-9]+$"
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
COMPACT_DATE = r"^[0-9]{8}$"
US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
US_DATE_PADDED = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
TIME_SUFFIX = r"[T ].*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim surrounding spaces; an empty result becomes NULL."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def parse_id(c: Column | str) -> Column:
    """Digits only (after trimming), fitting a 32-bit int; anything else is NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DIGITS), t.try_cast("int"))


def parse_int(c: Column | str) -> Column:
    """Optional minus then digits, fitting a 32-bit int; anything else is NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(SIGNED_DIGITS), t.try_cast("int"))


def parse_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Plain decimal text (no exponent, no units) rounded half up to ``scale``.

    NULL when the text is not a plain decimal or the rounded value does not fit
    ``decimal(precision, scale)``.
    """
    t = F.trim(_col(c))
    wide = t.try_cast("decimal(38,18)")
    return F.when(t.rlike(PLAIN_DECIMAL), F.round(wide, scale).try_cast(f"decimal({precision},{scale})"))


def parse_business_date(c: Column | str) -> Column:
    """Activity date as landed by the feeds.

    A trailing time part starting with ``T`` or a space is removed; then
    ``yyyy-MM-dd``, ``yyyyMMdd`` or ``M/d/yyyy`` is read. Impossible dates
    (``2024-02-30``) and any other spelling give NULL.
    """
    t = F.regexp_replace(F.trim(_col(c)), TIME_SUFFIX, "")
    return (
        F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(COMPACT_DATE), F.try_to_date(t, "yyyyMMdd"))
        .when(t.rlike(US_DATE), F.try_to_date(t, "M/d/yyyy"))
    )


def parse_roster_date(c: Column | str) -> Column:
    """HR dates: ``yyyy-MM-dd`` or ``MM/dd/yyyy``; anything else is NULL."""
    t = F.trim(_col(c))
    return (
        F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(US_DATE_PADDED), F.try_to_date(t, "MM/dd/yyyy"))
    )


def parse_flag(c: Column | str, default: bool = True) -> Column:
    """``1``/``true`` and ``0``/``false`` in any case; NULL or other text gives ``default``."""
    t = F.lower(F.trim(_col(c)))
    return F.when(t.isin("1", "true"), F.lit(True)).when(t.isin("0", "false"), F.lit(False)).otherwise(F.lit(default))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def utc_instant(value: datetime | date | str) -> Column:
    """A timestamp literal for a UTC wall-clock time, independent of the session zone."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = int(value.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def as_date(value: date | str) -> date:
    """Accept a ``date`` or an ISO ``yyyy-MM-dd`` string."""
    return value if isinstance(value, date) else date.fromisoformat(value)


def landed_on(ts: Column | str, day: date | str) -> Column:
    """``ts`` falls on UTC calendar day ``day``, as a range the Parquet scan can prune on."""
    d = as_date(day)
    start = datetime(d.year, d.month, d.day, tzinfo=timezone.utc)
    c = _col(ts)
    return (c >= utc_instant(start)) & (c < utc_instant(start + timedelta(days=1)))
