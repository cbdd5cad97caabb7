"""Read CSV files as numbered records, splitting each file across tasks according to its size.

Spark's CSV reader applies one header to every file, does not number records, and reads each file in
a single task when quoted fields may contain line breaks. This module instead reads files as lines,
detects record boundaries, and parses the fields with `from_csv`.

A split may start inside a quoted field, which cannot be detected from the split alone. The first pass
summarises each split for both initial quote states, and a sequential scan of the summaries resolves
the actual state (Ge et al., "Speculative Distributed CSV Data Parsing for Big Data Analytics",
SIGMOD 2019). The second pass numbers the records within their partitions. Only records that span a
split boundary are shuffled. The driver collects and broadcasts one small row per split, comparable
to the split list that Spark itself keeps to plan the scan.
"""

import csv
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    format_string,
    from_csv,
    lit,
    raise_error,
    repeat,
    rtrim,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from studylake.workers import Batches, map_batches

# A field is quoted only if its first character is a quote, so the quote in `5" needle` is a literal.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]|"")*'
_CLOSING_QUOTE_PATTERN = r'"(?:[^",][^,]*)?'
_UNCLOSED_RECORD_PATTERN = rf'(?:(?:"{_QUOTED_CONTENT_PATTERN}{_CLOSING_QUOTE_PATTERN}|[^",][^,]*)?,)*"{_QUOTED_CONTENT_PATTERN}'
_ENDS_IN_QUOTES_PATTERNS = {
    False: rf"\A{_UNCLOSED_RECORD_PATTERN}\z",
    True: rf"\A{_QUOTED_CONTENT_PATTERN}(?:{_CLOSING_QUOTE_PATTERN},{_UNCLOSED_RECORD_PATTERN})?\z",
}

_CSV_OPTIONS = {
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "unescapedQuoteHandling": "STOP_AT_DELIMITER",
}
# A Unicode noncharacter, appended as a final field to determine a record's field count.
_END_SENTINEL = chr(0xFDD0)

_SPLIT_SUMMARY_SCHEMA = pa.schema(
    [
        ("split", pa.int64()),
        ("path", pa.string()),
        ("start", pa.int64()),
        ("ends_open", pa.list_(pa.bool_())),
        ("begun", pa.list_(pa.int64())),
        ("first_record", pa.string()),
    ]
)
_RECORDS_SCHEMA = pa.schema(
    [
        ("file", pa.int64()),
        ("source_row", pa.int64()),
        ("cut", pa.int64()),
        ("record", pa.string()),
    ]
)
_HEADERS_SCHEMA = pa.schema(
    [
        ("file", pa.int64()),
        ("source_file", pa.string()),
        ("columns", pa.list_(pa.string())),
    ]
)


class MalformedCsvError(ValueError):
    """Raised when a file cannot be parsed without losing or merging records."""


class _ResolvedSplit(NamedTuple):
    """A split's global index, resolved quote states, and count of records started earlier in its file."""

    file: int
    path: str
    place: int
    begun_before: int
    begins_open: bool
    ends_open: bool


class CsvFiles:
    """Reader for the headers and records of a set of CSV files. The constructor runs the first pass.

    Quoted fields may contain commas, doubled quotes and line breaks; backslashes are literals. Empty
    lines between records and trailing carriage returns are ignored. A file with an unclosed quote,
    CR-only line endings, or more values than header columns raises an error that names the file.

    Attributes:
        headers: one row per file that has a header, with `source_file` and the array `columns`.
        names: the sorted distinct column names across all headers.
    """

    def __init__(
        self, lines_df: DataFrame, resolve_source: Callable[[str], tuple[str, int]]
    ):
        """Summarise the splits, resolve their quote states and parse the headers.

        `lines_df` has `path`, split `start` and `text` columns, and must produce the same splits on every scan.
        `resolve_source` maps a path to its `source_file` and its part index within that file.
        """
        self._lines = lines_df.withColumn("split", xxhash64("path", "start"))
        summaries_by_file = defaultdict(list)
        summaries = map_batches(
            self._lines, _summarise_splits, _SPLIT_SUMMARY_SCHEMA
        ).collect()
        for summary in sorted(
            summaries, key=lambda summary: (resolve_source(summary.path), summary.start)
        ):
            summaries_by_file[resolve_source(summary.path)[0]].append(summary)

        resolved_splits, first_records = {}, {}
        for file_id, (source_file, file_summaries) in enumerate(
            summaries_by_file.items()
        ):
            record_count, in_quotes = 0, False
            for row in file_summaries:
                if not record_count and row.first_record is not None:
                    first_records[file_id] = row.first_record
                resolved_splits[row.split] = _ResolvedSplit(
                    file_id,
                    row.path,
                    len(resolved_splits),
                    record_count,
                    in_quotes,
                    row.ends_open[in_quotes],
                )
                record_count = record_count + row.begun[in_quotes]
                in_quotes = row.ends_open[in_quotes]
            if in_quotes:
                raise MalformedCsvError(
                    f"A quoted field is never closed in {source_file}"
                )

        self._texts = self._record_texts(resolved_splits)
        if any(
            split.begins_open and split.begun_before == 1
            for split in resolved_splits.values()
        ):
            first_records |= dict(
                self._texts.filter("source_row = 0").select("file", "record").collect()
            )
        source_files = list(summaries_by_file)
        headers = [
            (file_id, source_files[file_id], _parse_header(text, source_files[file_id]))
            for file_id, text in first_records.items()
        ]
        headers_table = pa.Table.from_pylist(
            [dict(zip(_HEADERS_SCHEMA.names, header)) for header in headers],
            _HEADERS_SCHEMA,
        )
        self._headers = lines_df.sparkSession.createDataFrame(headers_table)
        self._width = max((len(names) for _, _, names in headers), default=0)
        self.headers = self._headers.drop("file")
        self.names = sorted({name for _, _, names in headers for name in names})

    def records(self, **file_columns: Column) -> DataFrame:
        """Return one row per record, with a 1-based `source_row`, a `fields` array and file-level columns.

        File-level columns are those in `headers`, plus any that `file_columns` derives from them. Empty
        fields are null. Trailing commas beyond the header width carry no data and are ignored.
        """
        field_names = [f"_{index}" for index in range(self._width + 1)]
        header_width = size("columns")

        def parse_record(record: Column) -> Column:
            # Pad to the widest header so valid rows avoid Spark's slow path for malformed records.
            padded = concat(
                record,
                lit(f",{_END_SENTINEL}"),
                repeat(lit(","), self._width - header_width),
            )
            return from_csv(
                padded,
                ", ".join(f"{name} string" for name in field_names),
                _CSV_OPTIONS,
            )

        def extract_fields(row: Column) -> Column:
            values = array(*(row[name] for name in field_names))
            field_count = array_position(values, _END_SENTINEL).cast("int") - 1
            return when(
                field_count.between(0, header_width), F.slice(values, 1, field_count)
            )

        records_df = self._texts.filter("source_row > 0").join(
            broadcast(self._headers.withColumns(file_columns)), "file"
        )
        trimmed_fields = transform(
            array(parse_record(rtrim("record", lit(",")))), extract_fields
        )[0]
        extra_values_error = raise_error(
            format_string(
                "Record %d of %s has too many values", "source_row", "source_file"
            )
        )
        fields = coalesce(
            extract_fields(col("fields")), trimmed_fields, extra_values_error
        )
        return (
            records_df.withColumn("fields", parse_record(col("record")))
            .withColumn("fields", fields)
            .drop("file", "record")
        )

    def _record_texts(self, resolved_splits: dict[int, _ResolvedSplit]) -> DataFrame:
        broadcast_splits = self._lines.sparkSession.sparkContext.broadcast(
            resolved_splits
        )

        def number_records(batches: Batches) -> Batches:
            return _number_records(batches, broadcast_splits.value)

        def to_numbered_records(lines_df: DataFrame) -> DataFrame:
            return map_batches(
                lines_df.select("split", "text"), number_records, _RECORDS_SCHEMA
            )

        complete_df = to_numbered_records(self._lines).filter("cut IS NULL").drop("cut")
        fragment_splits = {
            key: split.path
            for key, split in resolved_splits.items()
            if split.begins_open or split.ends_open
        }
        if not fragment_splits:
            return complete_df
        fragments_df = to_numbered_records(
            self._lines.filter(
                col("path").isin(set(fragment_splits.values()))
                & col("split").isin(set(fragment_splits))
            )
        )
        merged_record = array_join(
            sort_array(collect_list(struct("cut", "record")))["record"], "\n"
        ).alias("record")
        return complete_df.unionByName(
            fragments_df.filter("cut IS NOT NULL")
            .groupBy("file", "source_row")
            .agg(merged_record)
        )


def _group_by_split(batches: Batches) -> Iterator[tuple[int, Batches]]:
    """Lazily group a partition's lines by split, slicing batches at split boundaries."""

    def slice_by_split(batch: pa.RecordBatch) -> Batches:
        boundaries = np.flatnonzero(np.diff(batch["split"].to_numpy())) + 1
        return (
            batch[start:end]
            for start, end in pairwise([0, *boundaries, len(batch)])
            if start < end
        )

    return groupby(
        (chunk for batch in batches for chunk in slice_by_split(batch)),
        lambda chunk: chunk["split"][0].as_py(),
    )


def _find_record_starts(
    lines: pa.Array, starts_in_quotes: bool
) -> tuple[np.ndarray, bool]:
    """Return the indices of lines that start a record, and whether the last line ends inside a quoted field."""
    quote_indices = np.flatnonzero(pc.match_substring(lines, '"'))
    next_if_unquoted, next_if_quoted = (
        pc.match_substring_regex(
            lines.take(quote_indices), _ENDS_IN_QUOTES_PATTERNS[state]
        ).to_pylist()
        for state in (0, 1)
    )
    states = [starts_in_quotes]
    for transitions in zip(next_if_unquoted, next_if_quoted):
        states.append(transitions[states[-1]])
    is_continuation = np.array(states)[
        np.searchsorted(quote_indices, np.arange(len(lines)))
    ]
    return (
        np.flatnonzero(
            ~is_continuation & ~np.asarray(pc.is_in(lines, pa.array(["", "\r"])))
        ),
        states[-1],
    )


def _summarise_splits(batches: Batches) -> Batches:
    """Yield each split's final quote state and number of record starts, for both initial quote states."""
    for split_id, chunks in _group_by_split(batches):
        in_quotes = [False, True]
        record_counts = [0, 0]
        first_record_lines = []
        for chunk in chunks:
            for initial_state in (True, False):
                starts, in_quotes[initial_state] = _find_record_starts(
                    chunk["text"], in_quotes[initial_state]
                )
                record_counts[initial_state] += len(starts)
            prior_count = record_counts[False] - len(starts)
            if prior_count <= 1:
                start, end = [*[0] * prior_count, *starts[:2], len(chunk), len(chunk)][
                    :2
                ]
                first_record_lines += chunk["text"][start:end].to_pylist()
        first_record = "\n".join(first_record_lines) if first_record_lines else None
        row = (
            split_id,
            chunk["path"][0].as_py(),
            chunk["start"][0].as_py(),
            in_quotes,
            record_counts,
            first_record,
        )
        yield pa.record_batch([[value] for value in row], schema=_SPLIT_SUMMARY_SCHEMA)


def _number_records(
    batches: Batches, resolved_splits: Mapping[int, _ResolvedSplit]
) -> Batches:
    """Assemble lines into numbered records (the header is 0). For record fragments, `cut` is the split index."""
    for split_id, chunks in _group_by_split(batches):
        split = resolved_splits[split_id]
        next_row = first_row = split.begun_before - split.begins_open
        for records, is_last in _assemble_records(
            (chunk["text"] for chunk in chunks), split.begins_open
        ):
            row_numbers = np.arange(next_row, next_row + len(records))
            is_incomplete = is_last and split.ends_open
            is_continuation = (row_numbers == first_row) & split.begins_open
            fragment_order = pa.array(
                np.full(len(row_numbers), split.place),
                mask=~(is_continuation | is_incomplete),
            )
            records = records if is_incomplete else pc.ascii_rtrim(records, "\r\n")
            yield pa.record_batch(
                [
                    np.full(len(row_numbers), split.file),
                    row_numbers,
                    fragment_order,
                    records,
                ],
                schema=_RECORDS_SCHEMA,
            )
            next_row += len(records)


def _assemble_records(
    chunks: Iterable[pa.Array], in_quotes: bool
) -> Iterator[tuple[pa.Array, bool]]:
    """Yield `(records, is_last)` for a split, keeping trailing empty lines. The last record is yielded separately."""
    pending_lines = [] if in_quotes else None
    for lines in chunks:
        starts, in_quotes = _find_record_starts(lines, in_quotes)
        if pending_lines is not None:
            pending_lines += lines[: starts[0] if len(starts) else None].to_pylist()
        if len(starts):
            if pending_lines is not None:
                yield pa.array(["\n".join(pending_lines)]), False
            yield pc.binary_join(
                pa.ListArray.from_arrays(starts, lines.cast(pa.string())), "\n"
            ), False
            pending_lines = lines[starts[-1] :].to_pylist()
    if pending_lines is not None:
        yield pa.array(["\n".join(pending_lines)]), True


def _parse_header(header: str, source_file: str) -> Sequence[str]:
    """Parse a header into column names, disambiguating empty or duplicate names by position."""
    try:
        names = next(csv.reader([header.rstrip("\r\n")]))
    except csv.Error as error:
        raise MalformedCsvError(
            f"The header of {source_file} cannot be read; does it end in a line feed?"
        ) from error
    return [
        (
            name
            if name and name not in names[:index]
            else f"{name}_column_{index + 1}".removeprefix("_")
        )
        for index, name in enumerate(names)
    ]
