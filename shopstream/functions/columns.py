"""Column builders: time buckets, text checks, masking and tokens.

Times in the feeds are epoch milliseconds (``ts``) or timestamps
(``arrival_ts``, ``recv_ts``).  Buckets are computed from the epoch value
with integer arithmetic so a date or hour is the UTC one whatever the
session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
US_PER_HOUR = 3_600_000_000
US_PER_DAY = 86_400_000_000

# A product-name token: one Han character alone, or a run of other letters
# and digits (Java regex syntax, applied to lower-cased text).
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"

# create_time as the order table stores it: date and time, nothing else.
DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
WHOLE_PATTERN = r"^[+-]?\d+$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ts_utc_date(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(_c(ms) / MS_PER_DAY).cast("int"))


def ts_utc_hour(ms: Column | str) -> Column:
    """Two-digit UTC hour ('00'-'23') of an epoch-millisecond value."""
    hour = F.pmod(F.floor(_c(ms) / MS_PER_HOUR), F.lit(24))
    return F.lpad(hour.cast("string"), 2, "0")


def ts_utc_minute_start(ms: Column | str) -> Column:
    """Start of the UTC minute holding an epoch-millisecond value."""
    return F.timestamp_millis(F.floor(_c(ms) / 60_000) * 60_000)


def arrival_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp, microseconds truncated."""
    return F.floor(F.unix_micros(_c(ts)) / 1000)


def utc_date_of(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / US_PER_DAY).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """A timestamp truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(_c(ts)) / US_PER_HOUR) * US_PER_HOUR)


def is_exact_datetime(text: Column | str) -> Column:
    """True when text is a real date and time written yyyy-MM-dd HH:mm:ss."""
    t = _c(text)
    return (t.rlike(DATETIME_PATTERN)
            & F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull())


def amount_text_to_decimal(text: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """A decimal number written as text, or null when empty or not numeric."""
    t = _c(text)
    return F.when(t.rlike(DECIMAL_PATTERN),
                  t.try_cast(f"decimal({precision},{scale})"))


def whole_number(text: Column | str) -> Column:
    """A whole number written as text, or null."""
    t = _c(text)
    return F.when(t.rlike(WHOLE_PATTERN), t.try_cast("bigint"))


def mask_phone(tel: Column | str) -> Column:
    """First four characters of a phone number followed by exactly seven '*'.

    Whatever the length: '' gives '*******', '13' gives '13*******'; null
    stays null.
    """
    t = _c(tel)
    return F.concat(F.substring(t, 1, 4), F.lit("*******"))


def name_tokens(text: Column | str) -> Column:
    """Search tokens of a product name or keyword (lower case, Unicode rules)."""
    return F.regexp_extract_all(F.lower(_c(text)), F.lit(TOKEN_PATTERN), 0)


def age_from_birthday(birthday: Column | str, as_of: Column | str) -> Column:
    """Whole 365-day years from a yyyy-MM-dd birthday to a date; 0 if unusable."""
    b = _c(birthday)
    born = F.when(b.rlike(DATE_PATTERN), F.try_to_date(b, "yyyy-MM-dd"))
    years = F.floor(F.datediff(_c(as_of), born) / 365).cast("int")
    return F.coalesce(years, F.lit(0))


def share(part: Column | str, whole: Column | str) -> Column:
    """part / whole as a double, null when whole is 0."""
    return F.try_divide(_c(part).cast("double"), _c(whole).cast("double"))


def day_start_ms(day: str) -> int:
    """Epoch milliseconds of 00:00 UTC on a yyyy-MM-dd day (for scan-level ts ranges)."""
    import datetime as _dt
    d = _dt.date.fromisoformat(day)
    return (d - _dt.date(1970, 1, 1)).days * MS_PER_DAY
