"""Cross-sectional portfolio sorts that test whether Slow %D predicts next week's returns."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, isnotnull, product, struct, when

from barloom.functions.formulas import INDICATOR_DECIMALS
from barloom.functions.numbers import floor_divide
from barloom.functions.times import FIRST_MONDAY, time_bucket, utc_date
from barloom.operators.bars import filter_positive_bars
from barloom.operators.indicators import add_stochastic
from barloom.operators.ranking import add_group_positions
from barloom.operators.series import SYMBOL_BARS, Series
from barloom.settings import DEFAULT_PERIODS, Periods
from barloom.storage import stage

_SYMBOL_WEEKS = Series(["symbol"], ["week_start"])
_PORTFOLIO_WEEKS = Series(["portfolio"], ["week_start"])
# Rounding ties like 0.1953125 are common, so pre-round to keep floating-point error from deciding the direction.
_ROUNDING_DECIMALS = 10


def weekly_portfolios(
    daily_bars: DataFrame, num_portfolios: int = 5, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Sort symbols by Slow %D into ``num_portfolios`` equal-sized portfolios, rebalanced at the end of each UTC week.

    ``portfolio`` 1 has the lowest values, with ties broken by symbol. For each ``week_start``, a portfolio reports
    its size (``members``), mean return over the next calendar week (``gain``), fraction of members that are new since
    its previous rebalance (``turnover``) and compounded returns to date (``equity``). A member with no bar in the
    next week has a zero return, which keeps look-ahead bias out of the membership. Weeks with fewer symbols than
    portfolios are skipped, as are bars without four positive OHLC prices.
    """
    if num_portfolios < 1:
        raise ValueError(f"there must be at least one portfolio, not {num_portfolios}")
    ranked = add_group_positions(
        stage(_weekly_readings_and_returns(daily_bars, periods)),
        ["week_start"],
        ["reading", "symbol"],
    )
    portfolio = (
        1 + floor_divide(num_portfolios * col("place"), col("group_size"))
    ).cast("int")
    members = ranked.where(col("group_size") >= num_portfolios).withColumn(
        "portfolio", portfolio
    )

    # Count members by the week they were last in the same portfolio to avoid a self-join across weeks.
    last_held = when(
        _SYMBOL_WEEKS.previous("portfolio") == col("portfolio"),
        _SYMBOL_WEEKS.previous("week_start"),
    )
    cohorts = members.withColumn("last_held", last_held).groupBy(
        "week_start", "portfolio", "last_held"
    )
    cohorts = cohorts.agg(count("*").alias("members"), F.sum("gain").alias("gain"))
    weekly_stats = cohorts.groupBy("week_start", "portfolio").agg(
        F.sum("members").alias("members"),
        (F.sum("gain") / F.sum("members")).alias("gain"),
        F.max(struct("last_held", "members")).alias("latest"),
    )

    previous_week = _PORTFOLIO_WEEKS.previous("week_start")
    retained_count = when(
        col("latest.last_held") == previous_week, col("latest.members")
    ).otherwise(0)
    turnover = when(
        previous_week.isNotNull(), (col("members") - retained_count) / col("members")
    )
    equity = product(1 + col("gain")).over(_PORTFOLIO_WEEKS.so_far)
    return weekly_stats.withColumns({"turnover": turnover, "equity": equity}).drop(
        "latest"
    )


def _weekly_readings_and_returns(daily_bars: DataFrame, periods: Periods) -> DataFrame:
    """Return each symbol's end-of-week Slow %D (``reading``) and its return to the next week's last bar (``gain``)."""
    week_start = utc_date(time_bucket("date_time", timedelta(weeks=1), FIRST_MONDAY))
    weeks_to_next = datediff(SYMBOL_BARS.next("week_start"), "week_start") / 7
    forward_return = when(
        col("weeks_to_next") == 1, SYMBOL_BARS.next("close") / col("close") - 1
    ).otherwise(0.0)
    rounded_slowd = F.round(F.round("slowd", _ROUNDING_DECIMALS), INDICATOR_DECIMALS)
    return (
        add_stochastic(filter_positive_bars(daily_bars), periods, SYMBOL_BARS)
        .withColumn("week_start", week_start)
        .withColumn("weeks_to_next", weeks_to_next)
        .where(~col("weeks_to_next").eqNullSafe(0))
        .select(
            "symbol",
            "week_start",
            rounded_slowd.alias("reading"),
            forward_return.alias("gain"),
        )
        .where(isnotnull("reading"))
    )
