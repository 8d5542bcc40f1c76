"""Reversible removal of boilerplate: lines that appear in many documents, such as menus and footers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, when
from pyspark.sql.pandas.types import from_arrow_type

from barloom.llm.corpus import (
    RANK_COLUMNS,
    expand_struct,
    materialize,
    rank_columns,
    text_bytes,
)
from barloom.llm.line_index import LineIndex

_DROPPED_LINES_TYPE = pa.list_(
    pa.struct([("number", pa.int32()), ("line", pa.binary())])
)
_RESULT_TYPE = pa.struct(
    [("kept", pa.binary()), ("n_lines", pa.int64()), ("dropped", _DROPPED_LINES_TYPE)]
)


def drop_frequent_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """Remove the lines that are frequent in ``index`` from each row's ``text``.

    Texts are split on line feeds, and the remaining lines are rejoined unchanged. Adds ``n_lines``, the original line
    count, and ``dropped``, the ``number`` and ``line`` of each removed line. Existing columns with those names are
    replaced; all others pass through. A null or empty text counts as one empty line and is left unchanged. A text
    whose lines are all removed becomes empty. No rows are filtered out, and duplicate rows get the same result.

    The documents do not have to be in the index. If its filters are small enough to broadcast, no text is shuffled;
    otherwise the texts are joined once to their frequent line numbers. Both strategies give the same result.
    """
    rule = index.rule
    result_type = from_arrow_type(_RESULT_TYPE)
    rows = docs.drop("n_lines", "dropped").select(
        struct("*").alias("row"), *rank_columns()
    )
    original_text = col("row.text").cast("string")
    text = coalesce(original_text, lit("")).cast("binary")
    if is_frequent := index.broadcast_test(docs):
        result = arrow_udf(
            lambda texts: _remove_lines(
                texts, _get_line_numbers(rule.hash_lines(texts, is_frequent))
            ),
            result_type,
        )(text)
    else:
        rows = rows.join(
            materialize(index.frequent_lines(docs)).hint("merge"),
            list(RANK_COLUMNS),
            "left",
        )
        result = arrow_udf(_remove_lines, result_type)(text, "numbers")
    updated_row = (
        col("row")
        .withField("text", _replace_if_not_null(original_text, col("kept")))
        .alias("row")
    )
    dropped = col("dropped").cast("array<struct<number int, line string>>")
    return (
        rows.select("row", expand_struct(result))
        .select(updated_row, "n_lines", "dropped")
        .select("row.*", "n_lines", dropped)
    )


def restore_lines(cleaned_docs: DataFrame) -> DataFrame:
    """Reverse :func:`drop_frequent_lines` and return the original rows.

    This avoids retaining the original corpus: if deletions make some lines infrequent, restore and rerun the removal.
    """
    restored_text = arrow_udf(_reinsert_lines, "binary")(
        text_bytes(),
        "n_lines",
        col("dropped").cast(from_arrow_type(_DROPPED_LINES_TYPE)),
    )
    return cleaned_docs.withColumn(
        "text", _replace_if_not_null(col("text"), restored_text)
    ).drop("n_lines", "dropped")


def _replace_if_not_null(text: Column, replacement: Column) -> Column:
    return when(text.isNotNull(), replacement.cast("string"))


def _get_line_numbers(lines: pa.ListArray) -> pa.ListArray:
    return pa.ListArray.from_arrays(lines.offsets, lines.values.field("number"))


def _remove_lines(texts: pa.Array, numbers: pa.Array) -> pa.Array:
    results = []
    for text, frequent_numbers in zip(texts, numbers):
        lines = dict(enumerate(text.as_py().split(b"\n")))
        dropped = [
            (number, lines.pop(number)) for number in frequent_numbers.as_py() or ()
        ]
        results.append((b"\n".join(lines.values()), len(lines) + len(dropped), dropped))
    return pa.array(results, _RESULT_TYPE)


def _reinsert_lines(
    texts: pa.Array, line_counts: pa.Array, dropped: pa.Array
) -> pa.Array:
    restored = []
    for text, line_count, entries in zip(texts, line_counts.to_pylist(), dropped):
        kept_lines, dropped_lines = iter(text.as_py().split(b"\n")), {
            entry["number"]: entry["line"] for entry in entries.as_py()
        }
        restored.append(
            b"\n".join(
                dropped_lines[number] if number in dropped_lines else next(kept_lines)
                for number in range(line_count)
            )
        )
    return pa.array(restored, pa.binary())
