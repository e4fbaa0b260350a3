"""Code lists, zones and defaults shared by the reports.

Every value here is a default: the report functions take each list as an
argument so that a deployment with other codes can pass its own.
"""

from __future__ import annotations

# Zone of the business day. Reports are cut at Eastern midnight, daylight time included.
REPORT_ZONE = "America/New_York"
UTC = "UTC"

# Role codes: organization director, head coach and assistant coach.
DIRECTOR_ROLES = ("OD",)
COACH_ROLES = ("HC", "AC")

# Contact types: the director's primary e-mail, the e-mail types used to
# attribute messages, and the phone types joined into the contact number.
DIRECTOR_EMAIL_TYPES = ("PEML",)
ATTRIBUTION_EMAIL_TYPES = ("PEML", "ATEML")
PHONE_TYPES = ("HMFON", "WKFON", "CLFON", "OFON")

# Statuses that count as handed in, per track (the BGC track stores them upper case).
REG_SATISFIED = ("Provided", "Provided_HardCopy", "Completed_Previously")
BGC_SATISFIED = ("PROVIDED", "PROVIDED_HARDCOPY", "COMPLETED_PREVIOUSLY")

# Training courses that count, and the completed status code.
COUNTED_COURSES = (52, 53, 54, 55)
COMPLETED_STATUS = "C"

# Message types counted by the weekly report, in output column order.
MESSAGE_TYPES = (
    "TRAINING_REMINDER",
    "REG_REMINDER",
    "BGC_REMINDER",
    "VERIFICATION_CODE",
    "CONTENT_PACKAGES",
)
MESSAGE_COLUMNS = (
    "training_reminders_sent_today",
    "reg_reminders_sent_today",
    "bgc_reminders_sent_today",
    "verification_codes_sent_today",
    "content_packages_sent_today",
)

# Seasons with an id at or above this bound are test seasons.
TEST_SEASON_FLOOR = 10000

# Version labels of the registration status report.
LATEST_ACTIVE = "LATEST_ACTIVE"
LATEST_INACTIVE = "LATEST_INACTIVE"
OLD_ACTIVE_ANOMALY = "OLD_ACTIVE_ANOMALY"
HISTORICAL = "HISTORICAL"

# Default parameters: the report date, the report clock and the entry-link base.
DEFAULT_REPORT_DATE = "2026-01-11"
DEFAULT_NOW = "2026-01-12 11:00:00"
DEFAULT_LINK_BASE = "https://portal.example/coach_entry/program/"

# Length of the reporting week: 7 days and one more second, both ends inclusive.
WINDOW_DAYS = 7
WINDOW_EXTRA_SECONDS = 1

# A ranking group with more rows than this is split across tasks.
HOT_GROUP_ROWS = 2_000_000
# Largest row count, and largest measured size of its values, of a side that
# may be broadcast to every executor.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024
