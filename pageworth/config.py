"""Job parameters, kept in one frozen dataclass so every step sees the same values."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta


@dataclass(frozen=True)
class PageValueConfig:
    """Parameters of the page-value job.

    The defaults describe the original study: events from 2016-10-31 to
    2016-12-02, visits up to a day earlier, Moscow wall-clock log times, a
    60-second logging lead before a visit start, CPA actions valued at
    ``offer_price * fee * 0.05`` and CPC clicks at 30 percent of the price.
    """

    start: str = "2016-10-31"
    end: str = "2016-12-02"
    visits_end: str = "2016-12-01"
    ok_status: str = "200"
    source_tz: str = "Europe/Moscow"
    lead_seconds: int = 60
    cpa_coefficient: float = 0.05
    cpc_rate: float = 30.0
    cpc_divisor: float = 100.0
    min_visits: int = 1000
    # bootstrap
    replicates: int = 1000
    max_draws: int = 50000
    seed: int = 1234
    alpha: float = 0.05
    bootstrap_block_rows: int = 1_000_000
    # skew handling: a user (or visit) with more rows than this gets its own,
    # finer time buckets so no single task holds all of its rows
    heavy_rows: int = 20_000
    coarse_bucket_seconds: int = 86_400

    def with_window(self, start: str, end: str, visits_end: str | None = None) -> "PageValueConfig":
        """The same parameters over another window; visits end a day before events by default."""
        if visits_end is None:
            visits_end = (date.fromisoformat(end) - timedelta(days=1)).isoformat()
        return replace(self, start=start, end=end, visits_end=visits_end)

    def single_day(self, day: str) -> "PageValueConfig":
        """Every window (events and visits) set to one day, as the page audit uses."""
        return replace(self, start=day, end=day, visits_end=day)

    def but(self, **changes) -> "PageValueConfig":
        return replace(self, **changes)


DEFAULT = PageValueConfig()
