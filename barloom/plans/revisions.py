"""Version history, point-in-time indicators and stale row detection from the bar revision feed.

A series has a bounded number of bars but an unbounded number of revisions. Windows therefore run over bars,
and anything ordered by revision is processed in segments. Joins from revisions to bars use the segment to
salt the join key, so a heavily revised bar is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bitwise_not,
    bool_or,
    call_function,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    posexplode,
    sequence,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from barloom.functions.formulas import fast_k, typical_price
from barloom.operators.arrivals import build_window_versions
from barloom.operators.history import filter_from_earliest_revised_bar
from barloom.operators.indicators import add_cci_from_window_columns
from barloom.operators.joins import asof_join
from barloom.operators.segments import SEGMENT, Segments, drop_padding_rows
from barloom.operators.series import BAR_SERIES, Series
from barloom.operators.tasks import deal, shuffle_by
from barloom.operators.totals import MergeableAggregate
from barloom.settings import BAR_KEY, PRICES, SERIES_KEY, DEFAULT_PERIODS, Periods
from barloom.storage import stage

# Sentinel revision number for the original bars in the bar tables.
_MIN_REVISION = -(2**63)
_NEWEST_FIRST = BAR_SERIES.backwards
_BY_REVISION = Series(SERIES_KEY, ["revision"])
_USED_PRICES = ["high", "low", "close"]


def version_history(revisions: DataFrame) -> DataFrame:
    """Return each bar's versions with their validity intervals (SCD Type 2). Unchanged revisions extend a version."""
    segments = Segments.of(revisions, Series(BAR_KEY, ["revision"]), copies=True)
    boundary_columns = {
        "_starts": segments.pieces.changes(*PRICES),
        "_next_published": segments.pieces.next("published_at"),
    }
    with_boundaries = drop_padding_rows(
        segments.overlapping(revisions, before=1, after=1).withColumns(boundary_columns)
    )
    numbered = segments.running(
        with_boundaries, {"version_number": MergeableAggregate.count(col("_starts"))}
    )
    versions = numbered.groupBy(*BAR_KEY, "version_number").agg(
        F.min("revision").alias("revision"),
        *[F.max(name).cast("double").alias(name) for name in PRICES],
        count("*").alias("revision_count"),
        min_by("published_at", "revision").alias("valid_from"),
        max_by("_next_published", "revision").alias("valid_to"),
    )
    return versions.withColumn("version_number", col("version_number").cast("int"))


def indicators_as_of_revision(
    bars: DataFrame, revisions: DataFrame, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Compute point-in-time Fast %K and both CCIs for the revised bar, as of immediately after each revision.

    Each revision is matched to the version of its bar's window in effect at the time, then exploded into one row
    per bar in that window. These rows are unioned with the bar states, matched to the latest state in revision
    order, and regrouped by revision. The cost is proportional to the number of revisions times the window length.
    """
    prices = [col(name).cast("double") for name in _USED_PRICES]
    changes = revisions.select("revision", *BAR_KEY, *prices).distinct()
    in_revised_window = F.max("revised").over(
        _NEWEST_FIRST.trailing(periods.longest_window)
    )
    required_bars = stage(
        _initial_bar_versions(bars, revisions)
        .withColumn("_in_reach", in_revised_window)
        .where("_in_reach")
    )
    original_bars = required_bars.where(col("born") == _MIN_REVISION).select(
        "born", *BAR_KEY, *_USED_PRICES
    )
    bar_states = changes.union(original_bars).select(
        "revision", *BAR_KEY, struct("revision", *_USED_PRICES).alias("_state")
    )

    segments = Segments.of(revisions, _BY_REVISION).within("date_time")
    member_segments = segments.times(periods.longest_window)
    window_versions = build_window_versions(
        deal(required_bars, *SERIES_KEY), periods.longest_window
    ).select(
        col("since").alias("revision"),
        *BAR_KEY,
        struct("since", "window").alias("_version"),
    )
    timeline = changes.select("revision", *BAR_KEY).unionByName(
        window_versions, allowMissingColumns=True
    )
    with_windows = (
        segments.times(2)
        .running(timeline, {"_held": MergeableAggregate.max("_version")})
        .where(isnull("_version"))
    )
    window_members = segments.deal(
        stage(with_windows.select("revision", *BAR_KEY, "_held.window")), "revision"
    ).select(
        "revision",
        *SERIES_KEY,
        col("date_time").alias("_revised"),
        posexplode("window").alias("_back", "date_time"),
    )
    with_prices = member_segments.running(
        window_members.unionByName(bar_states, allowMissingColumns=True),
        {"then": MergeableAggregate.max("_state")},
    )
    return _reduce_windows(
        member_segments.deal(with_prices.where(isnotnull("_back")), "revision"), periods
    )


def find_revisions_beyond_heal_window(
    bars: DataFrame, revisions: DataFrame, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Find revisions that arrived after their bar left the heal window, with the ``newer_bars`` count at that time.

    Naively counting bars with a later time but an earlier revision would join every revision to every
    bar. Instead, bars inserted by revisions are ranked newest first and grouped into power-of-two
    blocks, as in a Fenwick tree. The bars newer than a given bar decompose into one block per set bit
    of their count, and each block is counted with a running count in revision order.
    """
    is_inserted = col("born") != _MIN_REVISION
    rank_columns = {
        "_later_original": count_if(~is_inserted).over(_NEWEST_FIRST.before),
        "_later_added": count_if(is_inserted).over(_NEWEST_FIRST.before),
        "_all_added": count_if(is_inserted).over(_NEWEST_FIRST.whole),
        "_overtaken": F.min("born").over(_NEWEST_FIRST.before),
    }
    initial_versions = _initial_bar_versions(
        filter_from_earliest_revised_bar(bars, revisions), revisions
    )
    ranked = stage(
        initial_versions.withColumns(rank_columns)
        .where("revised")
        .select(*BAR_KEY, "born", *rank_columns)
    )
    segments = Segments.of(revisions, _BY_REVISION)
    salted_revisions = segments.assign(
        revisions.select("revision", *BAR_KEY, "published_at")
    )
    salted_ranks = (
        salted_revisions.select(*BAR_KEY, SEGMENT).distinct().join(ranked, BAR_KEY)
    )
    block_lookups = (
        salted_revisions.distinct()
        .join(salted_ranks, [*BAR_KEY, SEGMENT])
        .where(col("_overtaken") < col("revision"))
        .select(
            "revision",
            *BAR_KEY,
            "published_at",
            "_later_original",
            explode_outer(_block_pairs(bit=1)).alias("_pair"),
        )
    )
    insert_columns = col("born").alias("revision"), explode(_block_pairs(bit=0)).alias(
        "_pair"
    )
    events = block_lookups.unionByName(
        ranked.where(is_inserted).select(*SERIES_KEY, *insert_columns),
        allowMissingColumns=True,
    )
    is_insert_event = isnull("date_time")
    running_counts = segments.within("_pair").running(
        events, {"_arrived": MergeableAggregate.count(is_insert_event)}
    )
    return (
        running_counts.where(~is_insert_event)
        .groupBy("revision", *BAR_KEY, "published_at")
        .agg((F.max("_later_original") + F.sum("_arrived")).alias("newer_bars"))
        .where(col("newer_bars") >= periods.healed_bars)
    )


def find_stale_rows(
    bars: DataFrame, revisions: DataFrame, stored: DataFrame, length: int
) -> DataFrame:
    """Find stored rows where any of the trailing ``length`` bars was revised after the row was written."""
    last_published = revisions.groupBy(*BAR_KEY).agg(
        F.max("published_at").alias("published_at")
    )
    history = bars.select(*BAR_KEY).unionByName(
        stored.select(*BAR_KEY, "updated_at"), allowMissingColumns=True
    )
    timeline = (
        filter_from_earliest_revised_bar(history, revisions)
        .unionByName(last_published, allowMissingColumns=True)
        .repartition(*SERIES_KEY)
        .groupBy(*BAR_KEY)
        .agg(
            bool_or(isnull("updated_at")).alias("_is_bar"),
            F.max("published_at").alias("published_at"),
            F.max("updated_at").alias("updated_at"),
        )
        .withColumn("_bar_number", count_if("_is_bar").over(BAR_SERIES.so_far))
        .where(isnotnull("published_at") | isnotnull("updated_at"))
    )
    window = Series(SERIES_KEY, ["_bar_number"]).ordered.rangeBetween(1 - length, 0)
    revised_bar = when(isnotnull("published_at"), struct("date_time", "published_at"))
    revised_after_write = F.filter(
        "_revised", lambda bar: bar["published_at"] > col("updated_at")
    )
    stale_dependencies = timeline.withColumn(
        "_revised", collect_list(revised_bar).over(window)
    ).select(
        *SERIES_KEY,
        unix_micros("date_time").alias("_row"),
        (unix_micros("updated_at") + 1).alias("_after_write"),
        explode(revised_after_write["date_time"]).alias("date_time"),
    )
    # The forward as-of join selects the minimum, so invert the bits to get the highest revision.
    matched = asof_join(
        stage(stale_dependencies),
        revisions.select(
            *BAR_KEY, "revision", unix_micros("published_at").alias("_published")
        ),
        BAR_KEY,
        row_order=("_after_write", "_row"),
        event_order=("_published", "revision"),
        best=bitwise_not("revision"),
        forward=True,
    )
    return matched.groupBy(
        *SERIES_KEY, timestamp_micros("_row").alias("date_time")
    ).agg(
        count("*").cast("int").alias("revised_bars"),
        F.max(bitwise_not("match")).alias("newest_revision"),
        bool_or(unix_micros("date_time") == col("_row")).alias("own_bar_revised"),
    )


def _initial_bar_versions(bars: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return one row per bar with its first revision (``born``), a ``revised`` flag and its original prices, if any."""
    first_revisions = revisions.groupBy(*BAR_KEY).agg(F.min("revision").alias("born"))
    combined = bars.withColumn("born", lit(_MIN_REVISION)).unionByName(
        first_revisions, allowMissingColumns=True
    )
    return (
        shuffle_by(combined, *SERIES_KEY)
        .groupBy(*BAR_KEY)
        .agg(
            F.min("born").alias("born"),
            (F.max("born") != _MIN_REVISION).alias("revised"),
            *[F.max(name).alias(name) for name in _USED_PRICES],
        )
    )


def _reduce_windows(window_members: DataFrame, periods: Periods) -> DataFrame:
    """Aggregate window rows into per-revision indicators, using each bar's lag (``_back``) and as-of prices (``then``)."""
    lag = col("_back")
    high, low = (
        when(lag < periods.k_period, col(f"then.{name}")) for name in ("high", "low")
    )
    typical = typical_price("then.high", "then.low", "then.close")
    typical_columns = [f"_typical{offset}" for offset in range(periods.longest_window)]
    windows = window_members.groupBy(
        "revision", *SERIES_KEY, col("_revised").alias("date_time")
    ).agg(
        fast_k(
            F.max(when(lag == 0, col("then.close"))),
            when(count(high) == periods.k_period, F.max(high)),
            when(count(low) == periods.k_period, F.min(low)),
        ).alias("fastk"),
        *[
            F.max(when(lag == offset, typical)).alias(name)
            for offset, name in enumerate(typical_columns)
        ],
    )
    return add_cci_from_window_columns(windows, typical_columns, periods).select(
        "revision", *BAR_KEY, "fastk", "cci3", "cci9"
    )


def _block_pairs(bit: int) -> Column:
    """Return the IDs of the adjacent block pairs whose newer (``bit=0``) or older (``bit=1``) half contains a bar's rank."""
    rank = col("_later_added")
    levels = sequence(lit(0), F.length(F.bin("_all_added")) - 1)
    matching_levels = F.filter(levels, lambda level: bit_get(rank, level) == bit)
    return transform(
        matching_levels,
        lambda level: call_function("shiftright", rank, level + 1) * 64 + level,
    )
