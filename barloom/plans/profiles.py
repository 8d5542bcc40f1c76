"""Compute indicators for multiple profiles (named sets of periods) in one pass over the bars."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Mapping
from datetime import datetime
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from barloom.operators.bars import drop_incomplete_bars
from barloom.operators.history import in_lookback
from barloom.operators.indicators import add_cci, add_fast_ks
from barloom.operators.series import BAR_SERIES, repartition_for_compute
from barloom.operators.smoothing import add_ema
from barloom.operators.tasks import estimated_rows
from barloom.settings import BAR_KEY, DEFAULT_PERIODS, Periods

_LOG = logging.getLogger(__name__)
_PROFILE_SERIES = BAR_SERIES.within("profile").in_place
# Periods become window frames in the query plan, so profiles are processed in groups to keep each plan small.
_PERIODS_PER_GROUP = 64

# Maps each distinct set of periods to the names of the profiles that use it.
_ProfileGroup = Mapping[Periods, list[str]]


def load_profiles(settings: DataFrame, *, for_refresh: bool) -> dict[str, Periods]:
    """Return the valid profiles by name, logging a warning with the reason for each invalid one.

    ``heal_buckets`` is validated only when ``for_refresh`` is true, since only refreshes use it.
    """
    profiles = {}
    for row in (
        settings if for_refresh else settings.drop("heal_buckets")
    ).toLocalIterator():
        params = row.asDict()
        name = params.pop("profile")
        try:
            profiles[name] = Periods(**params)
        except ValueError as error:
            _LOG.warning("rejected profile %r: %s", name, error)
    return profiles


def sweep_periods(bars: DataFrame, profiles: Mapping[str, Periods]) -> DataFrame:
    """Backfill ``slowd``, ``short_cci`` and ``long_cci`` for every profile."""
    return _run_per_profile_group(profiles, lambda group: _sweep_group(bars, group))


def refresh_profiles(
    bars: DataFrame, profiles: Mapping[str, Periods], as_of: datetime
) -> DataFrame:
    """Return the refreshed rows for every profile, using each profile's own lookback and heal window."""
    return _run_per_profile_group(
        profiles, lambda group: _refresh_group(bars, group, as_of)
    )


def _run_per_profile_group(
    profiles: Mapping[str, Periods], run_group: Callable[[_ProfileGroup], DataFrame]
) -> DataFrame:
    if not profiles:
        return run_group({DEFAULT_PERIODS: [""]}).where(lit(False))
    names_by_periods = defaultdict(list)
    for name, periods in profiles.items():
        names_by_periods[periods].append(name)
    results = (
        run_group(dict(group))
        for group in batched(names_by_periods.items(), _PERIODS_PER_GROUP)
    )
    return reduce(lambda acc, df: acc.union(df), results)


def _sweep_group(bars: DataFrame, group: _ProfileGroup) -> DataFrame:
    profile_bars = _explode_by_profile(
        drop_incomplete_bars(bars),
        group,
        lambda periods: lit(True),
        estimated_rows(bars) * len(group),
    )
    smoothed = add_ema(
        profile_bars, "fastk", {"slowd": col("d_period")}, _PROFILE_SERIES
    )
    return smoothed.select("profile", *BAR_KEY, "slowd", "short_cci", "long_cci")


def _refresh_group(bars: DataFrame, group: _ProfileGroup, as_of: datetime) -> DataFrame:
    max_lookback_periods = max(group, key=lambda periods: periods.lookback_buckets)
    profile_bars = _explode_by_profile(
        bars.where(in_lookback(as_of, max_lookback_periods)),
        group,
        lambda p: in_lookback(as_of, p),
    )
    row_number = col("_place")
    # A window that extends beyond a profile's own lookback is incomplete for that profile.
    period_columns = {
        "fastk": "k_period",
        "short_cci": "cci_short",
        "long_cci": "cci_long",
    }
    return (
        profile_bars.withColumn("_place", F.row_number().over(_PROFILE_SERIES.ordered))
        .withColumn("_bars", count("*").over(_PROFILE_SERIES.whole))
        .withColumns(
            {
                name: when(row_number >= col(period), col(name))
                for name, period in period_columns.items()
            }
        )
        .transform(add_ema, "fastk", {"slowd": col("d_period")}, _PROFILE_SERIES)
        .where(col("_bars") - row_number <= col("heal_buckets"))
        .select(
            "profile",
            *BAR_KEY,
            "slowd",
            col("short_cci").alias("cci3"),
            col("long_cci").alias("cci9"),
        )
    )


def _explode_by_profile(
    bars: DataFrame,
    group: _ProfileGroup,
    predicate: Callable[[Periods], Column],
    row_count: int = 0,
) -> DataFrame:
    """Compute each distinct window once, then explode each bar into one row per profile where ``predicate`` holds."""
    cci_periods = {
        n for periods in group for n in (periods.cci_short, periods.cci_long)
    }
    k_periods = {periods.k_period for periods in group}
    indicators = add_cci(
        add_fast_ks(
            repartition_for_compute(bars, "symbol", row_count=row_count), k_periods
        ),
        cci_periods,
    )
    period_fields = ["k_period", "d_period", "cci_short", "cci_long", "heal_buckets"]
    profile_structs = [
        struct(
            lit(names).alias("_names"),
            *[expr(f"{getattr(periods, field)} AS {field}") for field in period_fields],
            expr(f"fastk{periods.k_period} AS fastk"),
            expr(f"cci{periods.cci_short} AS short_cci"),
            expr(f"cci{periods.cci_long} AS long_cci"),
            predicate(periods).alias("_read"),
        )
        for periods, names in group.items()
    ]
    exploded = indicators.select(*BAR_KEY, inline(array(*profile_structs))).where(
        "_read"
    )
    return exploded.withColumn("profile", explode("_names"))
