"""Recursive exponential moving average (EMA), computed with cumulative sums.

With ``a = 2 / (span + 1)``, a value that comes ``g`` rows after the previous one updates the EMA to
``weight * ema + (1 - weight) * value``, where ``weight = w / (w + a)`` and ``w = (1 - a) ** g``.

A window function cannot read its own previous result, but the recurrence has a closed form. Define a row's
*log decay* as the negative logarithm of the product of all decay weights up to it. A value's coefficient in a
later EMA is then its ``1 - weight`` times ``exp(its log decay - the later log decay)``, so the EMA is a cumulative
sum of terms scaled by ``exp(log decay)``, then rescaled. The cost per row is the same for any span, and no
Python UDF is needed.

``exp(log decay)`` would overflow on a long series. The sums are therefore computed in blocks of log decay, each
with its own scale, and each block's final sum is carried forward to later blocks.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    exp,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    sqrt,
    struct,
)

from barloom.functions.formulas import ema_decay_weight
from barloom.functions.numbers import finite_or_null
from barloom.operators.segments import SEGMENT, Segments
from barloom.operators.series import BAR_SERIES, POSITION, Series

_BLOCK_DECAY = 500
# At this log decay, even the largest 64-bit float underflows to exactly zero.
_UNDERFLOW_DECAY = 1500
# Size of the ring buffer of block sums. A sum has decayed to zero by the time its slot is overwritten.
_BLOCK_SLOTS = _UNDERFLOW_DECAY // _BLOCK_DECAY + 1
# Values with magnitude below 1 are scaled by this factor so their products with small weights do not underflow.
_SCALE_FACTOR = 2.0**800
_NON_NULL_POSITION_SQL = f"if(_value IS NULL, NULL, {POSITION})"


def add_ema(
    rows: DataFrame,
    value: str,
    spans: Mapping[str, int | Column],
    series: Series = BAR_SERIES,
    *,
    gaps: bool = True,
) -> DataFrame:
    """Add an EMA of ``value`` for each output column and span in ``spans``.

    The EMA is null before the first value in a series, is seeded with that value, and is forward-filled over
    missing values. It covers the full history of the series and stays between the running minimum and
    maximum. A span given as a column must be constant within a series.

    Args:
        gaps: whether values can be missing. Setting this to false saves two passes.
    """
    return _clamp_to_value_range(
        _add_local_ema(series.deal(rows), value, spans, series, gaps),
        rows.columns,
        spans,
    )


def add_segmented_ema(
    rows: DataFrame,
    value: str,
    spans: Mapping[str, int],
    segments: Segments,
    *,
    gaps: bool = True,
) -> DataFrame:
    """Add EMAs to series of any length by splitting them across tasks. Matches :func:`add_ema` up to rounding.

    Each segment is first smoothed independently. The EMA is linear in its initial value, so each row is
    then corrected by the decayed contribution of the EMA carried over from the preceding segments.
    """
    smoothed = _add_local_ema(
        segments.for_windows(rows), value, spans, segments.pieces, gaps
    )
    if segments.is_cut:
        start_states = _compute_segment_start_states(
            segments.long_series(smoothed), spans, segments
        )
        corrected = {
            name: _combine_ema(col(f"_inherited_{name}"), _local_ema_state(name))
            for name in spans
        }
        corrected |= {
            "_least": least("_least", "_least_before"),
            "_most": greatest("_most", "_most_before"),
        }
        smoothed = smoothed.join(
            start_states, list(segments.pieces.keys), "left"
        ).withColumns(corrected)
    return _clamp_to_value_range(smoothed, rows.columns, spans)


def _clamp_to_value_range(
    smoothed: DataFrame, columns: Sequence[str], ema_columns: Collection[str]
) -> DataFrame:
    """Clamp each EMA to the running min and max, so that rounding errors cannot change a constant series."""
    clamped = {
        name: f"least(greatest({name}, _least), _most) AS {name}"
        for name in ema_columns
    }
    return smoothed.selectExpr(
        *({name: f"`{name}`" for name in columns} | clamped).values()
    )


def _add_local_ema(
    rows: DataFrame,
    value: str,
    spans: Mapping[str, int | Column],
    series: Series,
    gaps: bool,
) -> DataFrame:
    """Add the EMAs, ``_value``, its bounds ``_least`` and ``_most``, ``POSITION`` and log decays ``_fade_<name>``."""
    for span in spans.values():
        if not isinstance(span, Column) and span < 1:
            raise ValueError(f"a span must be at least 1, not {span}")
    window_sql = _cumulative_window_sql(series)
    previous_position = f"max({_NON_NULL_POSITION_SQL}) OVER ({series.sql} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    running_stats = {
        "_gap": (
            f"{POSITION} - {previous_position}"
            if gaps
            else f"if({POSITION} = 1, NULL, 1)"
        ),
        "_least": f"min(_value) {window_sql}",
        "_most": f"max(_value) {window_sql}",
    }
    decay_weights = {
        f"_kept_{name}": ema_decay_weight(span, col("_gap"))
        for name, span in spans.items()
    }
    # Equivalent to the series order, but expressed so that Spark can reuse the sort from the last span's sums.
    block_sort_keys = (
        [] if series.descending else [f"_stretch_{name}" for name in spans][-1:]
    )
    presorted_series = replace(series, order=[*block_sort_keys, *series.order])
    log_decays = {}
    block_columns = {}
    running_sums = {}
    final_sums = {}
    for name in spans:
        decay_step = f"if(_value IS NULL OR _gap IS NULL, 0D, coalesce(-ln(_kept_{name}), {_UNDERFLOW_DECAY}D))"
        log_decays[f"_fade_{name}"] = (
            f"sum({decay_step}) {window_sql}"
            if gaps
            else f"{decay_step} * ({POSITION} - 1)"
        )
        block_id = f"floor(_fade_{name} / {_BLOCK_DECAY}D)"
        block_columns |= {
            f"_stretch_{name}": block_id,
            f"_scale_{name}": f"exp(_fade_{name} - {_block_end_sql(block_id)})",
        }
        running_sums |= _running_block_sums_sql(name, series)
        final_sums |= _final_block_sums_sql(name, presorted_series)

    smoothed = _with_sql_columns(
        series.with_position(rows.withColumn("_value", finite_or_null(value))),
        running_stats,
    ).withColumns(decay_weights)
    for columns in (
        log_decays,
        block_columns,
        running_sums,
        final_sums,
        {name: _ema_sql(name) for name in spans},
    ):
        smoothed = _with_sql_columns(smoothed, columns)
    return smoothed


def _running_block_sums_sql(name: str, series: Series) -> dict[str, str]:
    """Build SQL for the running sums of large and of small values in each block, decayed to the end of the block."""
    weight = f"(1D - coalesce(_kept_{name}, 0D)) * _scale_{name}"
    window_sql = _cumulative_window_sql(series.within(f"_stretch_{name}"))
    return {
        f"_large_{name}": f"sum({weight} * if(abs(_value) < 1D, 0D, _value)) {window_sql}",
        f"_small_{name}": f"sum({weight} * {_SCALE_FACTOR} * if(abs(_value) < 1D, _value, 0D)) {window_sql}",
    }


def _final_block_sums_sql(name: str, series: Series) -> dict[str, str]:
    """Build SQL for the sum of the latest block in each slot. These are computed for all spans in one pass.

    Each sum is encoded as a signed *horizon*: the log decay at which it shrinks to ``exp(-_UNDERFLOW_DECAY)``.
    This single number captures both its magnitude and its age.
    """
    block_id = f"_stretch_{name}"
    block_sum = f"_large_{name} + _small_{name} / {_SCALE_FACTOR}"
    horizon = f"sign({block_sum}) * (ln(abs({block_sum})) + {_block_end_sql(block_id)} + {_UNDERFLOW_DECAY}D)"
    slot_exprs = [
        f"CASE WHEN {block_id} % {_BLOCK_SLOTS}L = {slot}L THEN {horizon} END"
        for slot in range(_BLOCK_SLOTS)
    ]
    return {
        f"_horizon{slot}_{name}": f"last({expr}, true) {_cumulative_window_sql(series)}"
        for slot, expr in enumerate(slot_exprs)
    }


def _ema_sql(name: str) -> str:
    """Build SQL for the EMA: the current block's sums plus the decayed sums of earlier blocks."""
    terms = [
        f"_large_{name} / _scale_{name}",
        f"_small_{name} / (_scale_{name} * {_SCALE_FACTOR})",
    ]
    for slot in range(_BLOCK_SLOTS):
        horizon = f"_horizon{slot}_{name}"
        decayed_sum = f"sign({horizon}) * exp(abs({horizon}) - _fade_{name} - {_UNDERFLOW_DECAY}D)"
        terms.append(
            f"if({horizon} IS NULL OR _stretch_{name} % {_BLOCK_SLOTS}L = {slot}L, 0D, {decayed_sum})"
        )
    return " + ".join(terms)


def _block_end_sql(block_id: str) -> str:
    return f"({block_id} + 1D) * {_BLOCK_DECAY}D"


def _cumulative_window_sql(series: Series) -> str:
    return f"OVER ({series.sql} ROWS UNBOUNDED PRECEDING)"


def _with_sql_columns(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    return rows.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def _compute_segment_start_states(
    smoothed: DataFrame, spans: Mapping[str, int], segments: Segments
) -> DataFrame:
    """Return each segment's first value, the EMAs carried into it, and their decay weights at that value."""
    segment_series = segments.across
    non_null_position = F.expr(_NON_NULL_POSITION_SQL)
    end_states = smoothed.groupBy(*segments.pieces.keys).agg(
        count("*").alias("_rows"),
        F.min(non_null_position).alias("_first"),
        F.max(non_null_position).alias("_last"),
        min_by("_value", non_null_position).alias("_seed"),
        F.min("_value").alias("_least"),
        F.max("_value").alias("_most"),
        *[
            max_by(column, POSITION).alias(column)
            for name in spans
            for column in (name, f"_fade_{name}")
        ],
    )
    offset = col("_offset")
    gap = (
        offset
        + col("_first")
        - F.max(offset + col("_last")).over(segment_series.before)
    )
    decay_weights = {
        f"_surviving_{name}": ema_decay_weight(span, col("_gap"))
        for name, span in spans.items()
    }
    bounds = {
        "_least_before": F.min("_least").over(segment_series.before),
        "_most_before": F.max("_most").over(segment_series.before),
    }
    segment_state = struct(
        SEGMENT,
        "_seed",
        *decay_weights,
        *bounds,
        *[_local_ema_state(name).alias(name) for name in spans],
    )
    previous_emas = {
        f"_inherited_{name}": _propagate_ema(col("_step")[name]) for name in spans
    }
    return (
        end_states.withColumn(
            "_offset", F.sum("_rows").over(segment_series.so_far) - col("_rows")
        )
        .withColumns({"_gap": gap, **bounds})
        .withColumns(decay_weights)
        # The collected list has one entry per segment, and the number of segments is bounded.
        .groupBy(*segment_series.keys)
        .agg(sort_array(collect_list(segment_state)).alias("_step"))
        .withColumns(previous_emas)
        .select(*segment_series.keys, inline(arrays_zip("_step", *previous_emas)))
        .select(*segment_series.keys, "_step.*", *previous_emas)
        .drop(*spans)
    )


def _propagate_ema(local_states: Column) -> Column:
    """Return an array of the EMA carried into each segment, given an ordered array of local EMA states."""
    return aggregate(
        F.slice(local_states, 1, size(local_states) - 1),
        array(lit(None).cast("double")),
        lambda acc, state: array_append(acc, _combine_ema(element_at(acc, -1), state)),
    )


def _local_ema_state(name: str) -> Column:
    """Build a struct of the segment-local ``average``, its ``seed`` and the square ``root`` of the previous EMA's weight.

    The weight itself could underflow while a very large previous EMA still affects the result.
    """
    sqrt_weight = sqrt(f"_surviving_{name}") * exp(-col(f"_fade_{name}") / 2)
    return struct(
        col(name).alias("average"),
        col("_seed").alias("seed"),
        sqrt_weight.alias("root"),
    )


def _combine_ema(previous_ema: Column, local_state: Column) -> Column:
    """Adjust a segment-local EMA as if it had started from ``previous_ema``. Either may be null."""
    correction = (
        (previous_ema - local_state["seed"]) * local_state["root"] * local_state["root"]
    )
    return coalesce(
        local_state["average"] + correction, local_state["average"], previous_ema
    )
