"""Configuration for a single run."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo


def local_midnight(day: date, zone: str) -> datetime:
    """Return the start of `day` in `zone` as a timezone-aware datetime."""
    return datetime.combine(day, time.min, ZoneInfo(zone))


def lookback_start(as_of: date, days: int, zone: str) -> datetime:
    """Return local midnight `days` days before `as_of`."""
    return local_midnight(as_of - timedelta(days=days), zone)


@dataclass(frozen=True)
class Settings:
    """Parameters for the follow and list rules.

    Attributes:
        as_of: The run date. The library never reads the system clock, so runs are reproducible;
            the CLI passes today's date.
        zone: The time zone used for day and week boundaries.
        home_host: The default host for users whose reactions do not specify one.
        lookback_days: The number of days of notes that the follow rule considers.
        follow_threshold: The recent reaction count a user must exceed to be followed.
        min_share: The minimum fraction of all reactions a user needs to be added to a list.
        newest_notes: The number of most recent notes whose reactions are polled and loaded.
        page_size: The maximum number of items in one API response.
        forecast_from: The first forecast date. Models are trained on earlier dates.
    """

    as_of: date = date(2024, 1, 30)
    zone: str = "Asia/Tokyo"
    home_host: str = "home.example"
    lookback_days: int = 7
    follow_threshold: int = 5
    min_share: float = 0.02
    newest_notes: int = 100
    page_size: int = 100
    forecast_from: date = date(2023, 12, 23)

    def __post_init__(self) -> None:
        for name in ("lookback_days", "follow_threshold", "newest_notes", "page_size"):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} must not be negative")
        if not 0 <= self.min_share <= 1:
            raise ValueError("min_share is a fraction from 0 to 1")
        try:
            ZoneInfo(self.zone)
        except KeyError as error:
            raise ValueError(f"unknown time zone {self.zone!r}") from error

    @property
    def cutoff(self) -> datetime:
        """The start of the lookback window for recent notes."""
        return lookback_start(self.as_of, self.lookback_days, self.zone)

    @property
    def forecast_start(self) -> datetime:
        """The timestamp at which the training period ends and the forecast period starts."""
        return local_midnight(self.forecast_from, self.zone)


DEFAULTS = Settings()
