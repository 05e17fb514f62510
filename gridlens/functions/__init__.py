"""Column expressions shared by the operators: text, numbers, dates and times."""

from gridlens.functions.columns import as_col
from gridlens.functions.numeric import exact_sum, pct, round_half_away, safe_ratio
from gridlens.functions.text import (
    drop_leading_zeros,
    hyphenate_serial,
    is_all_digits,
    is_blank,
    parse_flag,
    remove_all_dot_zero,
    remove_trailing_dot_zero,
    strip_leading_zeros,
    strip_ws,
    zero_pad,
)
from gridlens.functions.timefmt import (
    DEFAULT_READ_ZONE,
    epoch_seconds_to_utc,
    format_read_ts,
    local_to_utc,
    monday_week_label,
    parse_date_any,
    parse_iso_date,
    parse_read_ts,
    slot_of,
    utc_date,
    utc_timestamp,
    week_monday,
)

__all__ = [
    "DEFAULT_READ_ZONE",
    "as_col",
    "drop_leading_zeros",
    "epoch_seconds_to_utc",
    "exact_sum",
    "format_read_ts",
    "hyphenate_serial",
    "is_all_digits",
    "is_blank",
    "local_to_utc",
    "monday_week_label",
    "parse_date_any",
    "parse_flag",
    "parse_iso_date",
    "parse_read_ts",
    "pct",
    "remove_all_dot_zero",
    "remove_trailing_dot_zero",
    "round_half_away",
    "safe_ratio",
    "slot_of",
    "strip_leading_zeros",
    "strip_ws",
    "utc_date",
    "utc_timestamp",
    "week_monday",
    "zero_pad",
]
