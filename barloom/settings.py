"""Timeframes, indicator periods and column names shared by all jobs."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import timedelta

SERIES_KEY = ["symbol", "timeframe"]
BAR_KEY = [*SERIES_KEY, "date_time"]
TARGET_KEY = ["schema_name", "target_table"]
PRICES = ["open", "high", "low", "close"]
# Stored column names are fixed, regardless of the configured periods.
INDICATORS = ["slowd", "cci3", "cci9"]

# Safety margin, added once to the warm-up bar count and again when converting it to a time range.
_LOOKBACK_MARGIN = 5


@dataclass(frozen=True)
class Timeframe:
    """A bar width with its source table and time bucket column."""

    label: str
    width: timedelta
    table: str
    bucket_column: str


SIX_HOURS = Timeframe("6h", timedelta(hours=6), "ohlc_6h", "bucket_6h")
DAILY = Timeframe("1d", timedelta(days=1), "ohlc_daily", "bucket_daily")
TIMEFRAMES = (SIX_HOURS, DAILY)


@dataclass(frozen=True)
class Periods:
    """Indicator periods and incremental refresh settings.

    Attributes:
        k_period: number of bars in the stochastic's high-low window.
        d_period: span of the EMA that smooths Fast %K into Slow %D.
        cci_short: number of bars in the short commodity channel index (CCI).
        cci_long: number of bars in the long CCI.
        heal_buckets: number of closed bars that a refresh rewrites along with the forming bar.
        tolerance: maximum fraction of Slow %D's weight that a refresh may lose by truncating history.
    """

    k_period: int = 9
    d_period: int = 3
    cci_short: int = 3
    cci_long: int = 9
    heal_buckets: int = 2
    tolerance: float = 1e-3

    def __post_init__(self) -> None:
        minimums = {
            "k_period": 1,
            "d_period": 1,
            "cci_short": 1,
            "cci_long": 1,
            "heal_buckets": 0,
        }
        for name, minimum in minimums.items():
            value = getattr(self, name)
            if not isinstance(value, int) or value < minimum:
                raise ValueError(
                    f"{name} must be a whole number of at least {minimum}, not {value!r}"
                )
        if not 0 < self.tolerance < 1:
            raise ValueError(
                f"tolerance must lie between 0 and 1, not {self.tolerance!r}"
            )

    @property
    def longest_window(self) -> int:
        """Largest window size, in bars, used by Fast %K or either CCI."""
        return max(self.k_period, self.cci_short, self.cci_long)

    @property
    def smoothing_warmup(self) -> int:
        """Number of bars for the weight of the Slow %D seed to decay to the tolerance or below."""
        decay_factor = (self.d_period - 1) / (self.d_period + 1)
        return math.ceil(math.log(self.tolerance, decay_factor)) if decay_factor else 0

    @property
    def warmup_bars(self) -> int:
        """Number of historical bars needed to compute the latest indicators of a series."""
        stochastic_bars = self.k_period + self.d_period - 1 + self.smoothing_warmup
        return max(stochastic_bars, self.cci_long) + _LOOKBACK_MARGIN

    @property
    def lookback_buckets(self) -> int:
        """Number of buckets that a refresh looks back from the current bucket."""
        return self.warmup_bars + _LOOKBACK_MARGIN

    @property
    def healed_bars(self) -> int:
        """Number of rows that a refresh writes per series: the forming bar plus the heal window."""
        return self.heal_buckets + 1


DEFAULT_PERIODS = Periods()
