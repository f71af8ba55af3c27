"""Split CSV files of any size into numbered records, using multiple tasks per file.

A quoted field may contain line breaks, so a task that starts mid-file cannot tell whether it is
inside a record. Files are therefore read as plain lines, and multiline records are reassembled
afterwards. Lines are merged only if they form a well-formed record, so malformed quoting affects
only its own line and not the rest of the file.
"""

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from changeledger.functions.columns import alias_columns
from changeledger.functions.text import (
    CSV_FIRST_LINE,
    CSV_LAST_LINE,
    CSV_MIDDLE_LINE,
    is_full_match,
)
from changeledger.operators.joins import union_by_name
from changeledger.operators.sequences import (
    with_window_columns,
    lead_struct,
    last_non_null,
    position,
    previous,
    running_sum,
)
from changeledger.operators.skew import HeavyKeys, find_heavy_keys
from changeledger.runtime import materialize

LINE_END = "\n"


def read_lines(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    record_delimiter: str = LINE_END,
) -> DataFrame:
    """Read each `line` of the files under `path`, with its file `path` and `block` offset."""
    lines = reader.text(path, lineSep=record_delimiter, recursiveFileLookup=True)
    metadata_columns = alias_columns(
        path="_metadata.file_path", block="_metadata.file_block_start"
    )
    return lines.select(*metadata_columns, F.col("value").alias("line"))


def split_records(lines: DataFrame, record_delimiter: str = LINE_END) -> DataFrame:
    """Convert a batch from `read_lines` into `path`, `record_no` and `record_text`.

    `lines` must still be in its original read order. A `record_delimiter` other than a line feed
    must never appear inside a record, as multiline reassembly is skipped in that case.
    """
    sort_key = F.struct("block", F.monotonically_increasing_id()).alias("place")
    lines = materialize(lines.select("path", sort_key, "line"))
    heavy_keys = find_heavy_keys(lines, "path")
    if record_delimiter != LINE_END:
        numbered = with_window_columns(
            lines, "path", ["place"], heavy_keys, record_no=position()
        )
        return numbered.select("path", "record_no", F.col("line").alias("record_text"))

    # Plain middle lines never open or close a multiline record, so they skip boundary detection.
    is_middle_line = is_full_match("line", CSV_MIDDLE_LINE)
    marked = union_by_name(
        [
            _mark_multiline_boundaries(lines.filter(~is_middle_line), heavy_keys),
            lines.filter(is_middle_line),
        ]
    ).fillna(0)
    with_depth = with_window_columns(
        marked, "path", ["place"], heavy_keys, depth=running_sum("step")
    )
    is_record_start = (F.col("depth") == F.col("step")).cast("long")
    numbered = with_window_columns(
        with_depth,
        "path",
        ["place"],
        heavy_keys,
        record_no=running_sum(is_record_start),
    )
    merged_lines = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "line")))["line"], LINE_END
    )
    record_text = F.regexp_replace(merged_lines, r"\r\z", "").alias("record_text")
    return numbered.groupBy("path", "record_no").agg(record_text)


def _mark_multiline_boundaries(lines: DataFrame, heavy_keys: HeavyKeys) -> DataFrame:
    """Add `step`: 1 on the first line of a multiline record, -1 on its last, and 0 otherwise.

    A line can match both patterns. In a run of such lines, every other one closes a record.
    """
    flagged = lines.withColumn("opens", is_full_match("line", CSV_FIRST_LINE))
    with_previous = with_window_columns(
        flagged,
        "path",
        ["place"],
        heavy_keys,
        number=position(),
        before=previous("opens"),
    )
    can_close = F.col("before.opens").eqNullSafe(True) & is_full_match(
        "line", CSV_LAST_LINE
    )
    runs = with_window_columns(
        with_previous.withColumn("can_close", can_close),
        "path",
        ["place"],
        heavy_keys,
        run_start=last_non_null(F.when(~F.col("can_close"), F.col("number"))),
        after=lead_struct("can_close"),
    )
    closes_record = (F.col("number") - F.col("run_start")) % 2 == 1
    step = F.when(closes_record, -1).when(F.col("after.can_close"), 1).otherwise(0)
    return runs.select(*lines.columns, step.alias("step"))
