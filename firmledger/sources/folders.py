"""Lossless reading and writing of folders of semicolon-delimited UTF-8 files.

In multiline mode, Spark's CSV reader processes each file in a single task. This reader splits files
into blocks like plain text. A task cannot know whether its block starts inside quotes, so it tracks
both quote states; the actual state is then resolved from one summary row per block.

The state changes only on a line that opens or closes a multiline quoted value. Lines are therefore
aggregated into runs that end at such a line, and the runs are sorted instead of the full text.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    first,
    format_string,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    rtrim,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from firmledger.errors import BadHeaderError
from firmledger.functions import records
from firmledger.runtime import Scratch
from firmledger.sources.file_lines import (
    HEADER_LINE,
    materialize_file_layouts,
    validate_lines,
    get_valid_line_rows,
)
from firmledger.sources.schemas import Source

# By default, Spark escapes with a backslash and trims values on write.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "sep": records.SEPARATOR,
    "quote": records.QUOTE,
    "escape": records.QUOTE,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_BLOCK_KEY = ["file_id", "block"]
# Values that depend on the initial quote state of a line or block are arrays indexed by state.
_OUTSIDE, _INSIDE = _STATES = 0, 1
# Runs never cross a page of this many lines, so the page can be the join key for lines and runs.
_PAGE_LINES = 1024


def write_csv_folder(rows: DataFrame, path: str) -> None:
    """Write rows as CSV to a new folder, with nulls as empty fields."""
    rows.write.options(**_CSV_OPTIONS).csv(
        path, lineSep="\n", nullValue="", emptyValue=""
    )


def read_csv_folder(
    spark: SparkSession, path: str, source: Source, scratch: Scratch | None = None
) -> DataFrame:
    """Read a source's files as string columns, matching columns by name and ignoring extra ones.

    Raises ``BadHeaderError`` if a header does not contain each declared column exactly once. A
    record with malformed quoting or the wrong field count fails the job that reads it. Empty
    lines are skipped. The result remains readable until ``scratch`` is freed.
    """
    scratch = scratch or Scratch(spark)
    source_name_column = {"source_name": lit(source.name)}
    lines = scratch.keep(_read_lines(spark, path))
    runs = scratch.keep(_resolve_run_states(scratch.keep(_aggregate_line_runs(lines))))
    header_runs = scratch.keep(runs.filter(col("first_record") == HEADER_LINE))
    layouts = materialize_file_layouts(
        _read_records(lines, header_runs).withColumns(source_name_column), [source]
    )
    invalid_layouts = layouts.filter(isnull("positions"))
    invalid_count, example_file = invalid_layouts.agg(
        count("*"), F.min("file_id")
    ).first()
    if invalid_count:
        raise BadHeaderError(
            f"{invalid_count} file(s) of {source.name} do not name each of {source.columns} "
            f"exactly once, such as {example_file}"
        )
    validated_lines = validate_lines(
        _read_records(lines, runs).withColumns(source_name_column), [source], layouts
    )
    raise_if_malformed = when(
        isnotnull("reason"), _raise_malformed_error(col("reason"))
    )
    reason = when(col("raw_line") == "", "empty").otherwise(raise_if_malformed)
    return get_valid_line_rows(
        validated_lines.withColumn("reason", reason), source
    ).select(*source.columns)


def _read_records(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Assemble the runs' records as ``raw_line``, with ``line_no`` and ``file_id`` (the path)."""
    serial = col("serial")
    starts_outside = col("before") == _OUTSIDE
    in_run = (_page_start("serial") == _page_start("last")) & serial.between(
        col("first"), col("last")
    )
    record_offset = when(starts_outside, serial - col("first")).otherwise(0)
    # The single-line and multiline branches use the same columns, so they can reuse any shuffle.
    line_texts = lines.select("file_id", "serial", "value")
    numbered_lines = line_texts.join(runs, in_run).withColumns(
        {
            "line_no": col("first_record") + record_offset,
            "after": when(serial == col("last"), col("after")).otherwise(col("before")),
        }
    )
    ends_with_cr = col("has_returns") & (col("after") == _OUTSIDE)
    text = when(ends_with_cr, regexp_replace("value", r"\r\z", "")).otherwise(
        col("value")
    )
    is_single_line = starts_outside & (col("after") == _OUTSIDE)
    # Fail before aggregating, or one unmatched quote could collect a whole file into one record.
    has_bad_quoting = _line_end_states()[col("before")].isNull() | (
        col("line_no") > col("records")
    )
    fragment = (
        when(has_bad_quoting, _raise_malformed_error(lit("bad_quoting")))
        .otherwise(text)
        .alias("part")
    )
    fragments = sort_array(collect_list(struct("block", "serial", fragment)))["part"]
    multiline_records = (
        numbered_lines.filter(~is_single_line)
        .groupBy("file_id", "line_no")
        .agg(array_join(fragments, "\n"))
    )
    return (
        numbered_lines.filter(is_single_line)
        .select("file_id", "line_no", text.alias("raw_line"))
        .union(multiline_records)
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their end states (``ends``) and a ``serial`` consecutive within a block."""
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
        "value",
        col("value").endswith("\r").alias("has_return"),
        _line_end_states().alias("ends"),
    )


def _aggregate_line_runs(lines: DataFrame) -> DataFrame:
    """Aggregate lines into runs in which only the last line can change the quote state.

    Each run has its ``first`` and ``last`` line, its state ``before`` and ``after``, the number of
    records that ``ended`` in it, and the offset of its first ``record`` within the block.
    """
    from_outside, from_inside = _state_transitions()
    can_change_state = (from_outside != _OUTSIDE) | (from_inside != _INSIDE)
    transition_columns = {
        "turn": when(can_change_state, col("serial")),
        "ends": when(can_change_state, col("ends")),
    }
    ordered_window = Window.partitionBy(*_BLOCK_KEY).orderBy("last")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    block_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        lines.withColumns(transition_columns)
        # A page's non-transition lines form one group. Its last line also ends a run, so every
        # page ends on a run boundary.
        .groupBy(*_BLOCK_KEY, _page_start("serial").alias("page"), *transition_columns)
        .agg(
            F.min("serial").alias("lowest"),
            F.max("serial").alias("last"),
            min_by("has_return", "serial").alias("has_return"),
        )
        .withColumn(
            "first",
            coalesce(
                lag("last").over(ordered_window) + 1, F.min("lowest").over(block_window)
            ),
        )
        .withColumn("flips", _count_state_flips(ordered_window))
        .withColumn(
            "after", array(*(_state_after(ordered_window, state) for state in _STATES))
        )
        .withColumn(
            "before", coalesce(lag("after").over(ordered_window), lit(list(_STATES)))
        )
        .withColumn("ended", array(*map(_count_completed_records, _STATES)))
        .withColumn(
            "record",
            array(
                *(
                    F.sum(col("ended")[state]).over(preceding_window)
                    for state in _STATES
                )
            ),
        )
        .drop("page", "turn", "ends", "flips")
    )


def _resolve_run_states(runs: DataFrame) -> DataFrame:
    """Resolve each run's actual quote states and its ``first_record`` number within the file."""
    entry_state = col("entry")
    return runs.join(_resolve_block_states(runs), _BLOCK_KEY).select(
        "block",
        "first",
        "last",
        col("before")[entry_state].alias("before"),
        col("after")[entry_state].alias("after"),
        (col("records_before") + zeroifnull(col("record")[entry_state]) + 1).alias(
            "first_record"
        ),
        "records",
        "has_returns",
    )


def _resolve_block_states(runs: DataFrame) -> DataFrame:
    """Resolve each block's ``entry`` state and ``records_before``, and add file-level metadata."""
    file_window = Window.partitionBy("file_id")
    ordered_window = file_window.orderBy("block")
    record_count = col("ended")[col("entry")]
    return (
        runs.groupBy(*_BLOCK_KEY)
        .agg(
            array(*(max_by(col("after")[state], "last") for state in _STATES)).alias(
                "ends"
            ),
            array(*(F.sum(col("ended")[state]) for state in _STATES)).alias("ended"),
            min_by("has_return", "lowest").alias("has_returns"),
        )
        .withColumn("flips", _count_state_flips(ordered_window))
        .withColumn("exit", _state_after(ordered_window, _OUTSIDE))
        .withColumn("entry", lag("exit", default=_OUTSIDE).over(ordered_window))
        .select(
            *_BLOCK_KEY,
            "entry",
            (F.sum(record_count).over(ordered_window) - record_count).alias(
                "records_before"
            ),
            F.sum(record_count).over(file_window).alias("records"),
            first("has_returns").over(ordered_window).alias("has_returns"),
        )
    )


def _page_start(serial_column: str) -> Column:
    return col(serial_column) - col(serial_column) % _PAGE_LINES


def _line_end_states() -> Column:
    """Return a line's end state for each start state, or null where its quoting is malformed."""
    line = rtrim("value", lit("\r"))
    end_states = map(
        records.ends_inside_quotes, (line, concat(lit(records.QUOTE), line))
    )
    return array(*end_states).cast("array<int>")


def _state_transitions() -> list[Column]:
    """Return a row's end state for each start state. Malformed lines leave the state unchanged."""
    return [coalesce(col("ends")[state], lit(state)) for state in _STATES]


def _count_state_flips(window: WindowSpec) -> Column:
    """Return a running count of the rows that invert the quote state."""
    from_outside, from_inside = _state_transitions()
    return count_if(from_outside > from_inside).over(window)


def _state_after(window: WindowSpec, initial_state: int) -> Column:
    """Return the state after each row: the last reset state, inverted once per subsequent flip.

    A row resets the state if both start states lead to the same end state.
    """
    from_outside, from_inside = _state_transitions()
    reset_state = when(from_outside == from_inside, from_outside + col("flips"))
    base_state = coalesce(
        last(reset_state, ignorenulls=True).over(window), lit(initial_state)
    )
    return ((base_state + col("flips")) % 2).cast("int")


def _count_completed_records(entry: int) -> Column:
    """Count a run's lines that end outside quotes. All but the last keep the run's start state."""
    records_before_last = when(
        col("before")[entry] == _OUTSIDE, col("last") - col("first")
    ).otherwise(0)
    return records_before_last + (col("after")[entry] == _OUTSIDE).cast("int")


def _raise_malformed_error(reason: Column) -> Column:
    message = "MALFORMED_RECORD: %s in record %d of %s"
    return raise_error(format_string(message, reason, "line_no", "file_id"))
