"""Business parameters for the jobs and their default values."""

from dataclasses import dataclass
from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from txrisk.functions.clock import DAY, HOUR


def utc(moment: str | date | datetime) -> datetime:
    """Convert `moment` to a UTC datetime, treating dates as midnight and naive values as UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    elif not isinstance(moment, datetime):
        moment = datetime.combine(moment, time())
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


@dataclass(frozen=True)
class Period:
    """A transaction time range with inclusive bounds.

    A date bound is treated as midnight, so the rest of the end date is excluded.
    """

    start: datetime
    end: datetime

    @classmethod
    def of(cls, start: str | date | datetime, end: str | date | datetime) -> "Period":
        if utc(end) < utc(start):
            raise ValueError(f"the period ends ({end}) before it starts ({start})")
        return cls(utc(start), utc(end))

    def holds(self, column: str = "ts") -> Column:
        return F.col(column).between(self.start, self.end)


@dataclass(frozen=True)
class FeatureWindows:
    """Lookback window lengths and label delay for the history features, in days."""

    days: tuple[int, ...] = (1, 7, 30)
    label_delay_days: int = 7

    def __post_init__(self) -> None:
        if not self.days or min(self.days) < 1 or len(set(self.days)) < len(self.days):
            raise ValueError(
                f"window lengths must be distinct and positive, got {self.days}"
            )
        if self.label_delay_days < 0:
            raise ValueError(
                f"the label delay cannot be negative, got {self.label_delay_days}"
            )

    def __str__(self) -> str:
        return f"windows of {list(self.days)} days and a label delay of {self.label_delay_days}"

    @property
    def customer_columns(self) -> list[str]:
        return [
            f"customer_id_{stat}_{w}"
            for w in self.days
            for stat in ("nb_tx", "avg_amount")
        ]

    @property
    def terminal_columns(self) -> list[str]:
        return [
            f"terminal_id_{stat}_{w}" for w in self.days for stat in ("nb_tx", "risk")
        ]

    @property
    def terminal_hours(self) -> dict[int, tuple[int, int]]:
        """Minimum and maximum lookback, in hour buckets, for each terminal risk window."""
        delay_hours = 24 * self.label_delay_days
        return {w: (delay_hours + 1, delay_hours + 24 * w) for w in self.days}

    @property
    def reach_seconds(self) -> dict[str, int]:
        """Maximum lookback in seconds for customer and terminal features, by key column."""
        return {
            "customer_id": max(self.days) * DAY,
            "terminal_id": self.reach_days * DAY + HOUR,
        }

    @property
    def reach_days(self) -> int:
        """Maximum lookback of any feature in calendar days, including the label delay."""
        return self.label_delay_days + max(self.days)


FEATURE_WINDOWS = FeatureWindows()

TRAINING_PERIOD = Period.of("2022-10-05", "2022-11-04")
TEST_PERIOD = Period.of("2022-11-05", "2022-12-04")
VALIDATION_PERIOD = Period.of("2022-11-26", "2022-12-03")

# The staging version serves predictions; the latest version is the candidate to replace it.
STAGING_VERSION = 2
LATEST_VERSION = 3
