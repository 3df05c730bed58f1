"""Reassemble CSV records from lines, so that one large file can be parsed in parallel.

Lines can be read from any offset, but whether one continues a quoted value depends on all preceding lines.
Each line is therefore evaluated for both start states, using the `csv_text` dialect: whether it ends inside
quotes when starting outside (`from_outside`) or inside (`from_inside`). These state transitions are composed
within segments of lines (`stretch`) and then across segments, so a single task handles only one row per segment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from pawledger.functions.columns import holds
from pawledger.operators.dedup import first_per_key
from pawledger.sources.csv_text import (
    BYTE_ORDER_MARK,
    OPENING_QUOTE,
    QUOTED_TEXT,
    with_header,
)
from pawledger.storage.workspace import materialize, materialize_result

# Sort key for lines in a file: the byte offset of the input split, then the line's position within that split.
_LINE_ORDER = ("block", "line_no")
_SEGMENT_KEYS = ["file_path", "block", "stretch"]
_LINES_PER_STRETCH = 10_000
_TRANSITION_COLUMNS = ("from_outside", "from_inside")

_UNCLOSED_QUOTE_PATTERN = (
    rf'(?:[^"]++|{OPENING_QUOTE}{QUOTED_TEXT}"|(?!{OPENING_QUOTE})")*+"'
)


def parse_records_from_lines(lines: DataFrame) -> DataFrame:
    """Like `parse_records_from_texts`, but for input rows with `line`, `file_path`, `block` and `line_no`."""
    records = materialize_result(
        lines.sparkSession, lambda: _merge_multiline_records(lines), "csv-records"
    )
    blocks = materialize(
        records.groupBy("file_path", "block").agg(F.min("line_no").alias("line_no")),
        "csv-blocks",
    )
    file_starts = materialize(
        first_per_key(blocks, ["file_path"], _LINE_ORDER), "csv-starts"
    )
    first_records = records.join(file_starts, ["file_path", *_LINE_ORDER], "left_semi")
    headers = with_header(first_records, "record").select(
        "file_path", "header", "positions", struct(*_LINE_ORDER).alias("header_place")
    )
    # Replicate the header per block to avoid skew: the join stays as evenly distributed as the scan.
    block_headers = materialize(
        blocks.drop("line_no").join(headers, "file_path"), "csv-headers"
    )
    return (
        records.join(block_headers, ["file_path", "block"])
        .withColumn(
            "record", when(struct(*_LINE_ORDER) != col("header_place"), col("record"))
        )
        .drop(*_LINE_ORDER, "header_place")
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    file_columns = [
        name for name in lines.columns if name not in ("line", *_LINE_ORDER)
    ]
    grouped = _with_record_group(lines)
    single_line_records = grouped.filter(isnull("group")).select(
        *file_columns, *_LINE_ORDER, col("line").alias("record")
    )
    multiline_records = (
        grouped.filter(isnotnull("group"))
        .groupBy(*file_columns, "group")
        .agg(sort_array(collect_list(struct(*_LINE_ORDER, "line"))).alias("parts"))
        .select(
            *file_columns,
            *(get("parts", 0)[name].alias(name) for name in _LINE_ORDER),
            array_join("parts.line", "\n").alias("record"),
        )
    )
    record = col("record")
    without_trailing_cr = when(
        record.endswith("\r"), left(record, length(record) - 1)
    ).otherwise(record)
    return (
        single_line_records.unionByName(multiline_records)
        .withColumn("record", without_trailing_cr)
        .filter(~record.isin("", BYTE_ORDER_MARK))
    )


def _with_record_group(lines: DataFrame) -> DataFrame:
    """Add a `group` id shared by the lines of each multiline record; it is null on all other lines."""
    line = col("line")
    segment_window = Window.partitionBy(*_SEGMENT_KEYS).orderBy("line_no")
    has_quote = line.contains('"')
    can_close_quote = has_quote & line.rlike(rf'\A{QUOTED_TEXT}"')
    state_columns = {
        "stretch": expr(f"line_no div {_LINES_PER_STRETCH}"),
        "can_close": can_close_quote,
        "from_outside": has_quote & line.rlike(rf"\A{_UNCLOSED_QUOTE_PATTERN}"),
        "from_inside": ~can_close_quote
        | line.rlike(rf'\A{QUOTED_TEXT}"{_UNCLOSED_QUOTE_PATTERN}'),
    }
    # Materialize so that both uses below see the same blocks, which two file scans would not guarantee.
    lines = materialize(
        _compose_transitions(lines.withColumns(state_columns), segment_window),
        "csv-lines",
    )

    ends_in_quotes = _select_by_start_state("from_inside", "from_outside")
    is_continuation = coalesce(
        lag(ends_in_quotes).over(segment_window), "starts_inside"
    )
    prior_record_count = count_if(~ends_in_quotes).over(segment_window) - (
        ~ends_in_quotes
    ).cast("int")
    # A quote that is never closed does not start a multiline record.
    is_multiline = (is_continuation | ends_in_quotes) & holds(
        struct(*_LINE_ORDER) <= col("last_closer")
    )
    group_id = when(is_multiline, col("earlier_ends") + prior_record_count)
    return lines.join(_compute_segment_states(lines), _SEGMENT_KEYS).withColumn(
        "group", group_id
    )


def _compute_segment_states(lines: DataFrame) -> DataFrame:
    """Return each segment's start state, prior record count, and the last line in its file that can close a quote."""
    file_window = Window.partitionBy("file_path")
    ordered_file_window = file_window.orderBy("block", "stretch")
    segment_summaries = lines.groupBy(*_SEGMENT_KEYS).agg(
        *(max_by(name, "line_no").alias(name) for name in _TRANSITION_COLUMNS),
        *(count_if(~col(name)).alias(f"ends_{name}") for name in _TRANSITION_COLUMNS),
        F.max(when(col("can_close"), col("line_no"))).alias("line_no"),
    )
    record_end_count = _select_by_start_state("ends_from_inside", "ends_from_outside")
    return (
        _compose_transitions(segment_summaries, ordered_file_window)
        .withColumn(
            "starts_inside",
            lag("from_outside", default=False).over(ordered_file_window),
        )
        .select(
            *_SEGMENT_KEYS,
            "starts_inside",
            (
                F.sum(record_end_count).over(ordered_file_window) - record_end_count
            ).alias("earlier_ends"),
            F.max(when(isnotnull("line_no"), struct(*_LINE_ORDER)))
            .over(file_window)
            .alias("last_closer"),
        )
    )


def _compose_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace `from_outside` and `from_inside` with the cumulative transitions from the start of the window.

    A transition preserves, toggles or resets the quote state; only toggles since the last reset matter.
    """
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    toggle_count = col("flips")
    reset_offset = last(
        when(from_outside == from_inside, from_outside.cast("int") + toggle_count),
        ignorenulls=True,
    ).over(window)
    end_states = {
        name: (coalesce(reset_offset, lit(start_state)) + toggle_count) % 2 == 1
        for start_state, name in enumerate(_TRANSITION_COLUMNS)
    }
    return (
        transitions.withColumn(
            "flips", count_if(from_outside & ~from_inside).over(window)
        )
        .withColumns(end_states)
        .drop("flips")
    )


def _select_by_start_state(inside_column: str, outside_column: str) -> Column:
    return when(col("starts_inside"), col(inside_column)).otherwise(col(outside_column))
