"""Time-zone conversion and the reporting week.

Stored timestamps are ``timestamp_ntz`` values holding UTC. Every conversion
names both zones, so the session time zone never changes a result. The
window bounds are literal expressions that Catalyst folds to constants,
which lets them reach the Parquet scan as pushed filters while the stored
columns stay bare.
"""

from __future__ import annotations

import datetime as _dt
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from coachledger import config

_DATE_RE = re.compile(r"^\d{4}-\d{2}-\d{2}$")
_TS_RE = re.compile(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$")


def parse_report_date(value: str | _dt.date) -> _dt.date:
    """A report date as ``YYYY-MM-DD`` (or a date); anything else raises ValueError."""
    if isinstance(value, _dt.datetime):
        raise ValueError(f"report date must be a date, not a timestamp: {value!r}")
    if isinstance(value, _dt.date):
        return value
    if not isinstance(value, str) or not _DATE_RE.match(value):
        raise ValueError(f"malformed report date: {value!r}")
    return _dt.date.fromisoformat(value)


def parse_instant(value: str | _dt.datetime) -> _dt.datetime:
    """A UTC instant as ``YYYY-MM-DD HH:MM:SS[.ffffff]`` (or a naive datetime)."""
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return value
    if not isinstance(value, str) or not _TS_RE.match(value):
        raise ValueError(f"malformed instant: {value!r}")
    return _dt.datetime.fromisoformat(value.replace("T", " "))


def timestamp_literal(value: str | _dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal; built from text so no local zone is applied."""
    instant = parse_instant(value)
    return F.lit(instant.isoformat(sep=" ")).cast("timestamp_ntz")


def to_local(ts: Column, zone: str = config.REPORT_ZONE) -> Column:
    """UTC instant to the wall time of ``zone``, dropping the offset."""
    return F.convert_timezone(F.lit(config.UTC), F.lit(zone), ts)


def to_utc(ts: Column, zone: str = config.REPORT_ZONE) -> Column:
    """Wall time of ``zone`` to the UTC instant."""
    return F.convert_timezone(F.lit(zone), F.lit(config.UTC), ts)


def eastern_date(ts: Column, zone: str = config.REPORT_ZONE) -> Column:
    """Calendar date of a UTC instant in the report zone."""
    return F.to_date(to_local(ts, zone))


def expiry_status(end: Column, now: Column) -> Column:
    """``EXPIRED`` when ``now`` is later than ``end``, else ``Active`` (a NULL end is Active)."""
    return F.when(now > end, F.lit("EXPIRED")).otherwise(F.lit("Active"))


@dataclass(frozen=True)
class ReportWindow:
    """The reporting week of one report date, as UTC ``timestamp_ntz`` expressions.

    ``end`` is the instant of the local midnight opening the report date;
    ``start`` is the instant of the local wall time 7 days and 1 second
    earlier. Both ends are inclusive, so windows a week apart share a second,
    and across a clock change the span is 167 or 169 hours plus that second.
    """

    report_date: _dt.date
    zone: str
    start: Column
    end: Column

    def contains(self, ts: Column) -> Column:
        """``start <= ts <= end``; NULL fails."""
        return ts.between(self.start, self.end)

    def up_to_end(self, ts: Column) -> Column:
        """``ts <= end``; NULL fails."""
        return ts <= self.end

    @property
    def label(self) -> Column:
        """``Report for (UTC): MM/dd/yyyy HH:mm:ss to MM/dd/yyyy HH:mm:ss``."""
        fmt = "MM/dd/yyyy HH:mm:ss"
        return F.concat(
            F.lit("Report for (UTC): "),
            F.date_format(self.start, fmt),
            F.lit(" to "),
            F.date_format(self.end, fmt),
        )


def report_window(
    report_date: str | _dt.date = config.DEFAULT_REPORT_DATE,
    zone: str = config.REPORT_ZONE,
    days: int = config.WINDOW_DAYS,
    extra_seconds: int = config.WINDOW_EXTRA_SECONDS,
) -> ReportWindow:
    """The week ending as ``report_date`` begins in ``zone``.

    The subtraction happens on local wall time before conversion to UTC.
    """
    d = parse_report_date(report_date)
    local_end = F.lit(f"{d.isoformat()} 00:00:00").cast("timestamp_ntz")
    local_start = F.timestamp_add(
        "SECOND", F.lit(-extra_seconds), F.timestamp_add("DAY", F.lit(-days), local_end)
    )
    return ReportWindow(d, zone, to_utc(local_start, zone), to_utc(local_end, zone))


def first_report_date_covering(ts: Column, zone: str = config.REPORT_ZONE) -> Column:
    """Earliest report date whose week end is at or after the instant ``ts``.

    That is the local date of ``ts``, or the next date unless ``ts`` falls
    exactly on local midnight.
    """
    local = to_local(ts, zone)
    day = F.to_date(local)
    return F.when(local == day.cast("timestamp_ntz"), day).otherwise(F.date_add(day, 1))


def as_instant(ntz: Column) -> Column:
    """A ``timestamp`` (instant) whose UTC rendering equals the ``timestamp_ntz`` value.

    Streaming watermarks need instants; this keeps the conversion independent
    of the session time zone.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, ntz))
