"""Column-expression helpers: text matching, time zones, windows and percentages."""

from coachledger.functions.numeric import percent, zero_if_null
from coachledger.functions.text import canonical_code, concat_text, match_key, text_equals, text_in, text_not_in
from coachledger.functions.time import (
    ReportWindow,
    eastern_date,
    expiry_status,
    parse_report_date,
    report_window,
    timestamp_literal,
    to_local,
    to_utc,
)

__all__ = [
    "ReportWindow",
    "canonical_code",
    "concat_text",
    "eastern_date",
    "expiry_status",
    "match_key",
    "parse_report_date",
    "percent",
    "report_window",
    "text_equals",
    "text_in",
    "text_not_in",
    "timestamp_literal",
    "to_local",
    "to_utc",
    "zero_if_null",
]
