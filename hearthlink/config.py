"""Fixed vocabularies, windows and thresholds shared by the jobs.

Everything that the jobs would otherwise hard-code (platform code lists, campaign names, date windows,
thresholds) lives here so that a caller can override it per run.  Dates are plain wall-clock values with
no zone; all timestamp columns are ``TIMESTAMP_NTZ``.  No job ever reads the clock: "today" is always an
explicit ``as_of`` parameter.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# App names are "<prefix><platform code>", e.g. "app-roku".
APP_PREFIX = "app-"

# Platform codes of phones and tablets (the "Mobile" class).
MOBILE_CODES = ("iphone", "ipad", "android", "firetablet", "android-samsung")

# Platform codes of connected TVs (the "OTT" class) used by the graph, candidate and audience jobs.
BASE_OTT_CODES = (
    "tvos", "xbox360", "xboxone", "roku", "for-samsung", "samsung", "amazon",
    "sony", "ps4", "ps3", "tivo", "androidtv", "comcast", "cox",
)

# Extra TV codes counted by the migration job and by the login-label job.
MIGRATION_EXTRA_OTT_CODES = ("opera", "vizio")
LOGIN_EXTRA_OTT_CODES = ("vizio", "enseo", "echoshow")

# Raw platform code of the web player; audience jobs drop these hits.
WEB_CODE = "Web"


@dataclass(frozen=True)
class Taxonomy:
    """Maps a platform code to 'Mobile' or 'OTT'; anything else gets ``default``."""

    mobile: tuple[str, ...]
    ott: tuple[str, ...]
    default: str | None = None

    def with_default(self, default: str | None) -> "Taxonomy":
        return Taxonomy(self.mobile, self.ott, default)

    def mobile_apps(self, prefix: str = APP_PREFIX) -> tuple[str, ...]:
        return tuple(prefix + c for c in self.mobile)


BASE_TAXONOMY = Taxonomy(MOBILE_CODES, BASE_OTT_CODES)
MIGRATION_TAXONOMY = Taxonomy(MOBILE_CODES, BASE_OTT_CODES + MIGRATION_EXTRA_OTT_CODES)
LOGIN_TAXONOMY = Taxonomy(MOBILE_CODES, BASE_OTT_CODES + LOGIN_EXTRA_OTT_CODES)

# Every code some job recognises (used by the hit-log quality report).
KNOWN_CODES = tuple(dict.fromkeys(
    MOBILE_CODES + BASE_OTT_CODES + MIGRATION_EXTRA_OTT_CODES + LOGIN_EXTRA_OTT_CODES + (WEB_CODE,)
))

# Survey campaigns that asked "is this TV yours?", split by how the phone was keyed.
REGISTERED_CAMPAIGNS = ("tv_link_check_0905_registered", "tv_link_check_0911_registered")
ANONYMOUS_CAMPAIGNS = ("tv_link_check_0905_anonymous", "tv_link_check_0911_anonymous")


def ts(value: str) -> dt.datetime:
    """Parse 'YYYY-MM-DD[ HH:MM:SS]' into a naive datetime."""
    return dt.datetime.fromisoformat(value)


@dataclass(frozen=True)
class Window:
    """Closed interval [start, end]; an end date means midnight at its start."""

    start: dt.datetime
    end: dt.datetime


def month_start_minus(as_of: dt.datetime, months: int) -> dt.datetime:
    """First day (00:00) of ``as_of``'s month, moved back ``months`` months."""
    total = as_of.year * 12 + (as_of.month - 1) - months
    return dt.datetime(total // 12, total % 12 + 1, 1)


@dataclass(frozen=True)
class Params:
    """All run parameters, defaulting to the values the analyses were tuned with."""

    as_of: dt.datetime = ts("2019-10-09")
    # Horizon of the "recent sessions" relation read by candidate generation and survey overlap.
    recent_since: dt.datetime = ts("2019-04-01")
    session_window: Window = Window(ts("2018-10-01"), ts("2019-10-01"))
    login_window: Window = Window(ts("2018-10-01"), ts("2019-10-08"))
    audience_window: Window = Window(ts("2018-10-09"), ts("2019-10-08"))
    zip_since: dt.datetime = ts("2018-10-01")
    country: str = "US"
    # Graph pruning.
    max_devices_per_ip: int = 5
    max_ip_rank: int = 10
    # Engagement for candidate generation.
    lookback_days: int = 90
    tenure_days: int = 7
    min_manual_seconds: int = 300
    # Migration.
    migration_months: int = 12
    retention_from_hours: int = 24
    retention_to_hours: int = 672
    ott_after_hours: int = 168
    ott_min_view_seconds: int = 10
    migration_factor: float = 0.329
    # Overlap.
    grace_minutes: int = 0
    # Audience cohorts.
    cohort_seed: str = "0.25"
    registered_campaigns: tuple[str, ...] = REGISTERED_CAMPAIGNS
    anonymous_campaigns: tuple[str, ...] = ANONYMOUS_CAMPAIGNS
    extra: dict = field(default_factory=dict)

    @property
    def migration_since(self) -> dt.datetime:
        return month_start_minus(self.as_of, self.migration_months)


DEFAULTS = Params()
