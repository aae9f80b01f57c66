"""Column expressions shared by the jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none depends on the session time zone.
"""

from shopstream.functions.columns import (
    age_from_birthday,
    amount_text_to_decimal,
    arrival_ms,
    is_exact_datetime,
    mask_phone,
    name_tokens,
    share,
    ts_utc_date,
    ts_utc_hour,
    ts_utc_minute_start,
    utc_date_of,
    utc_hour_start,
    whole_number,
    TOKEN_PATTERN,
)

__all__ = [
    "age_from_birthday", "amount_text_to_decimal", "arrival_ms", "is_exact_datetime",
    "mask_phone", "name_tokens", "share", "ts_utc_date", "ts_utc_hour",
    "ts_utc_minute_start", "utc_date_of", "utc_hour_start", "whole_number", "TOKEN_PATTERN",
]
