"""Layouts, lookup tables and run parameters of the reserve-price jobs.

Everything a run depends on (clock, publisher label, code maps, formats, limits)
lives here so that every action of one run agrees on the same values.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta, timezone

# Region codes of the feed and their readable names.
REGION_NAMES = {"CLUZ": "Luzon", "CVIS": "Visayas", "CMIN": "Mindanao"}

# Reserve commodity codes of the feed and their readable names.
COMMODITY_NAMES = {
    "Dr": "Dispatchable",
    "Rd": "Regulating Down",
    "Ru": "Regulating Up",
    "Fr": "Contingency",
}

# The six price columns every daily file must carry (any case, any order).
RAW_COLUMNS = (
    "time_interval",
    "region_name",
    "commodity_type",
    "resource_type",
    "marginal_price",
    "resource_name",
)

# Text fields a landed file may carry: the six required ones plus the optional market type.
FEED_FIELDS = RAW_COLUMNS + ("mkt_type",)

# Typed, cleaned price rows as the price table stores them.
CLEAN_COLUMNS = (
    "time_interval",
    "region_name",
    "commodity_type",
    "resource_type",
    "resource_name",
    "marginal_price",
    "is_battery",
    "source",
    "source_url",
    "ingested_at_utc",
)

# A price row is identified by interval, resource and commodity.
PRICE_KEY = ("time_interval", "resource_name", "commodity_type")

# Columns a stored price grid must provide before it can be re-enriched.
MAIN_REQUIRED = ("time_interval", "region_name", "commodity_type", "resource_name", "marginal_price")

# The plant reference: the match column and the five attributes it provides.
ATTRIBUTES = ("plant_name", "unit_generator", "location", "fuel", "operator_owner")
DIM_COLUMNS = ("resource_name",) + ATTRIBUTES

# Published layout, in internal (snake case) names.
PUBLISHED_COLUMNS = (
    "time_interval",
    "resource_name",
    "plant_name",
    "marginal_price",
    "unit_generator",
    "fuel",
    "commodity_type",
    "operator_owner",
    "region_name",
    "location",
    "ingested_at_utc",
    "source",
    "source_url",
)

# Display headers of the published table for the internal names that differ.
DISPLAY_NAMES = {
    "plant_name": "Plant name",
    "unit_generator": "unit/generator",
    "operator_owner": "operator/owner",
    "location": "Location",
}

# Older export layout: the published columns, but ending source, url, ingest time.
LEGACY_COLUMNS = PUBLISHED_COLUMNS[:10] + ("source", "source_url", "ingested_at_utc")

# Header synonyms of the plant reference, mapped to canonical names (after normalisation).
REFERENCE_ALIASES = {
    "resource_name": ("full_resource_name", "resource_name", "resource", "resources"),
    "plant_name": ("plant_name", "plant"),
    "unit_generator": ("unit_generator", "unit", "generator", "unit_gen", "unit_generators"),
    "location": ("location", "province"),
    "fuel": ("fuel", "fuel_type", "energy_type"),
    "operator_owner": ("operator_owner", "operator", "owner", "operator_and_owner", "operator_owner_name"),
}

# Tokens a daily file uses for a missing field.
MISSING_TOKENS = ("NA", "N/A", "n/a", "nan", "NaN", "null", "NULL")

# Daily file names carry their market day.
FILE_NAME_PREFIX = "MP_RESERVE_"
FILE_NAME_SUFFIX = ".csv"

# Time formats that the format report looks for, in this order.
REPORTED_TIME_FORMATS = ("yyyy-MM-dd H:mm:ss", "M/d/yyyy h:mm:ss a", "M/d/yyyy H:mm:ss", "M/d/yyyy H:mm", "M/d/yyyy")

UTC = timezone.utc


@dataclass(frozen=True)
class RunSettings:
    """Parameters of one run. All actions of a run use the same values.

    ``run_time`` is the run's instant (UTC); files landed after it are not yet visible.
    ``end_day`` is the newest market day of the scan window. ``extra_time_formats`` are read
    by cleaning after its own two formats, and listed by the format report.
    """

    run_time: datetime = datetime(2026, 1, 5, 23, 0, 0, tzinfo=UTC)
    end_day: date = date(2026, 1, 5)
    start_day: date | None = None
    max_days: int = 30
    missing_limit: int = 10
    min_file_bytes: int = 301
    source: str = "MKTOP"
    source_url: str = "https://market-data.example.org/reserve/clearing-prices/"
    reference_id: str = "plant_reference"
    reference_book: str = "plant_reference"
    price_book: str = "price_store"
    price_tab: str = "data"
    header_search_rows: int = 10
    min_header_score: int = 4
    market_offset_hours: int = 8
    unmatched_log_limit: int = 50
    extra_time_formats: tuple[str, ...] = ()

    def __post_init__(self):
        if self.missing_limit < 1:
            raise ValueError("missing_limit must be at least 1")
        if self.run_time.tzinfo is None:
            raise ValueError("run_time must carry a time zone")

    @staticmethod
    def nightly(now: datetime | None = None, **overrides) -> "RunSettings":
        """Settings of a run started now: the window ends on today's market day."""
        now = (now or datetime.now(UTC)).astimezone(UTC)
        market_today = (now + timedelta(hours=8)).date()
        return RunSettings(run_time=now, end_day=market_today, **overrides)

    def at(self, day: date) -> "RunSettings":
        """The same settings for the nightly run of ``day`` (23:00 UTC)."""
        return replace(self, end_day=day, run_time=datetime(day.year, day.month, day.day, 23, tzinfo=UTC))

    @property
    def ingested_at_text(self) -> str:
        return self.run_time.astimezone(UTC).strftime("%Y-%m-%d %H:%M:%S")

    @property
    def market_time_text(self) -> str:
        local = self.run_time.astimezone(UTC) + timedelta(hours=self.market_offset_hours)
        return local.strftime("%Y-%m-%d %H:%M:%S")

    @property
    def window_start(self) -> date:
        if self.start_day is not None:
            return self.start_day
        return self.end_day - timedelta(days=self.max_days - 1)
