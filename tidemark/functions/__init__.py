"""Column expressions shared by the jobs. All are built-in Spark expressions (no Python UDFs)."""

from tidemark.functions.columns import (
    OPEN_END_DATE,
    OPEN_END_TS,
    START_DATE,
    START_TS,
    bucketize,
    changed,
    discounted_revenue,
    epoch_utc_date,
    exact_ratio,
    fill_validity,
    from_cents,
    inclusive_days,
    lenient_bigint,
    lenient_date,
    lenient_int,
    line_amount,
    ntz_literal,
    parse_local_number,
    strip_spaces,
    to_cents,
    valid_date_text,
    whole_seconds,
)

__all__ = [
    "OPEN_END_DATE",
    "OPEN_END_TS",
    "START_DATE",
    "START_TS",
    "bucketize",
    "changed",
    "discounted_revenue",
    "epoch_utc_date",
    "exact_ratio",
    "fill_validity",
    "from_cents",
    "inclusive_days",
    "lenient_bigint",
    "lenient_date",
    "lenient_int",
    "line_amount",
    "ntz_literal",
    "parse_local_number",
    "strip_spaces",
    "to_cents",
    "valid_date_text",
    "whole_seconds",
]
