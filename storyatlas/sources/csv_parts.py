"""Split large scraped CSV files at record boundaries, so that one file can be read in parallel.

Fields can span lines, so a reader that starts mid-file cannot tell whether it is inside quotes, and Spark reads
such a file in a single task. This module scans each block of a file for both initial quote states (Ge et al.,
"Speculative distributed CSV data parsing for big data analytics", 2019). Combining the small scan summaries in order
resolves each block's actual state, along with the offset and number of its first record.

If tasks can seek within a file, no text is shuffled. Otherwise the blocks come from Spark's text reader.
"""

import bisect
import codecs
import csv
import io
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storyatlas.execution import (
    broadcast_if_small,
    materialize,
    materialize_columns,
    register_pickle_by_value,
    prevent_broadcast,
)

register_pickle_by_value(__name__)

_SCAN_CASES_TYPE = (
    "array<struct<ends_quoted: boolean, records: bigint, first_starts: array<bigint>>>"
)
_PARTS_TYPE = "array<struct<heading_size: bigint, start: bigint, size: bigint, first_record: bigint>>"
_BLOCK_SCHEMA = f"path string, split bigint, number bigint, length bigint, cases {_SCAN_CASES_TYPE}, opening binary, content binary"
_SLICES_TYPE = "array<struct<split: bigint, number: bigint, before: binary, start: int, length: int, first_record: bigint>>"
_QUOTE, _COMMA, _CR, _LF = b'",\r\n'
_PREFIX_BYTES = 64 * 1024
_BYTES_PER_TASK = 16 * 1024 * 1024


class SplitSpec(NamedTuple):
    """Files whose header has the ``needed`` columns are split into record-aligned parts of about ``part_bytes``."""

    part_bytes: int
    needed: frozenset[str]


def split_files(
    arrow_fs: fs.FileSystem,
    files: DataFrame,
    part_bytes: int,
    required_headers: frozenset[str],
) -> DataFrame:
    """Expand each ``path`` to one row per part, replacing ``size`` with ``heading_size, start, size, first_record``.

    A part holds about ``part_bytes`` of whole records and is read after the first ``heading_size`` bytes of its file.
    Small files become a single part without being opened. Files missing a required header are not valid tables, so
    they also stay in one part.
    """
    is_large = col("size") > part_bytes
    small_files = files.where(~is_large).withColumns(
        dict.fromkeys(["heading_size", "start", "first_record"], lit(0))
    )
    blocks = files.where(is_large).withColumn(
        "start", expr(f"explode(sequence(0L, size - 1, {part_bytes}))")
    )
    if not (num_blocks := blocks.count()):
        return small_files

    def scan_blocks(paths: pa.Array, starts: pa.Array) -> pa.Array:
        results = []
        for path, start in zip(paths.to_pylist(), starts.to_pylist()):
            with io.BufferedReader(arrow_fs.open_input_file(path)) as file:
                results.append(scan_block(file, start, start + part_bytes))
        return pa.array(results)

    def resolve_parts(paths: pa.Array, sizes: pa.Array, scans: pa.Array) -> pa.Array:
        results = []
        for path, size, file_scans in zip(
            paths.to_pylist(), sizes.to_pylist(), scans.to_pylist()
        ):
            with arrow_fs.open_input_file(path) as file:
                results.append(
                    list(
                        build_parts_from_scans(file, size, file_scans, required_headers)
                    )
                )
        return pa.array(results)

    scans_by_file = (
        _repartition_by_size(blocks, num_blocks * part_bytes, "path", "start")
        .withColumn("cases", arrow_udf(scan_blocks, _SCAN_CASES_TYPE)("path", "start"))
        .groupBy(files.columns)
        .agg(sort_array(collect_list(struct("start", "cases")))["cases"].alias("scans"))
    )
    parts = inline(arrow_udf(resolve_parts, _PARTS_TYPE)("path", "size", "scans"))
    return small_files.unionByName(
        materialize(scans_by_file.select(*files.drop("size").columns, parts))
    )


def split_lines(
    lines: DataFrame,
    files: DataFrame,
    part_bytes: int,
    required_headers: frozenset[str],
) -> DataFrame:
    """Expand each ``path`` to one row per part, replacing ``size`` with ``first_record, content`` (header included).

    ``lines`` holds ``path, split, value`` directly from Spark's text reader. A second scan might use different input
    splits, so the lines are read once and materialized while part boundaries are resolved. Records may span any
    input split, and a single shuffle assembles each part. The job fails if a file changes size after being listed.
    """

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (path, split), chunks in itertools.groupby(
            _iter_chunks(batches), lambda chunk: chunk[:2]
        ):
            for block_index, content in enumerate(
                _iter_blocks((chunk[2] for chunk in chunks), part_bytes)
            ):
                file_prefix = b"" if split or block_index else content[:_PREFIX_BYTES]
                values = (
                    path,
                    split,
                    block_index,
                    len(content),
                    _scan_lines(content, 0),
                    file_prefix,
                    content,
                )
                yield pa.record_batch([[value] for value in values], schema)

    def resolve_slices(paths: pa.Array, sizes: pa.Array, scans: pa.Array) -> pa.Array:
        file_rows = zip(paths.to_pylist(), sizes.to_pylist(), scans.to_pylist())
        return pa.array([list(_pieces(*row, required_headers)) for row in file_rows])

    schema = to_arrow_schema(StructType.fromDDL(_BLOCK_SCHEMA))
    file_cols = files.drop("size").columns
    terminated_lines = lines.selectExpr(
        "path", "split", "concat(binary(value), X'0A') AS line"
    )
    blocks = materialize_columns(
        terminated_lines.mapInArrow(scan_blocks, _BLOCK_SCHEMA)
    )
    block_summary = struct(blocks.drop("path", "content").columns)
    scans_by_file = blocks.groupBy("path").agg(
        sort_array(collect_list(block_summary)).alias("scans")
    )
    slices_expr = inline(
        arrow_udf(resolve_slices, _SLICES_TYPE)(
            "path", "size", coalesce("scans", array())
        )
    )
    slices = materialize(
        files.join(prevent_broadcast(scans_by_file), "path", "left").select(
            *file_cols, slices_expr
        )
    )
    slice_content_sql = "struct(split, number, string(concat(before, substring(content, start + 1, length))) AS bytes) AS piece"
    block_slices = blocks.drop("length").join(
        broadcast_if_small(slices), ["path", "split", "number"]
    )
    total_bytes = files.agg(F.sum("size")).first()[0]
    return (
        _repartition_by_size(
            block_slices.selectExpr(*file_cols, "first_record", slice_content_sql),
            total_bytes,
            "path",
            "first_record",
        )
        .groupBy(*file_cols, "first_record")
        .agg(
            expr(
                "binary(array_join(sort_array(collect_list(piece)).bytes, '')) AS content"
            )
        )
    )


def _repartition_by_size(df: DataFrame, total_bytes: int, *keys: str) -> DataFrame:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(total_bytes // _BYTES_PER_TASK, parallelism), *keys)


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, bytes]]:
    """Yield the path, split and concatenated lines of each input split within each batch."""
    for paths, splits, lines in (batch.columns for batch in batches if len(batch)):
        is_boundary = pc.or_(
            pc.not_equal(paths[1:], paths[:-1]), pc.not_equal(splits[1:], splits[:-1])
        )
        bounds = [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(lines)]
        for start, chunk in zip(
            bounds,
            pc.binary_join(pa.ListArray.from_arrays(bounds, lines), b"").to_pylist(),
        ):
            yield paths[start].as_py(), splits[start].as_py(), chunk


def _iter_blocks(chunks: Iterator[bytes], part_bytes: int) -> Iterator[bytes]:
    """Regroup whole lines into blocks. Every block except the last ends with the line that reaches ``part_bytes``."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        while end := buffer.find(b"\n", part_bytes - 1) + 1:
            yield bytes(buffer[:end])
            del buffer[:end]
    if buffer:
        yield bytes(buffer)


def _pieces(
    path: str, size: int, blocks: list[dict], required_headers: frozenset[str]
) -> Iterator[dict]:
    """Yield the block slices that make up each part of a file, with the bytes to prepend to each in ``before``.

    The text reader strips the BOM and does not report a trailing newline, so both are inferred from the file size.
    """
    size_diff = size - sum(block["length"] for block in blocks)
    if not blocks or size_diff not in (-1, 0, 2, 3):
        raise OSError(f"{path} has changed since it was listed.")
    bom = codecs.BOM_UTF8 if size_diff > 0 else b""
    file_prefix = bom + blocks[0]["opening"]
    offsets = list(
        itertools.accumulate((block["length"] for block in blocks), initial=len(bom))
    )
    scans = [
        [
            case | {"first_starts": [offset + start for start in case["first_starts"]]}
            for case in block["cases"]
        ]
        for block, offset in zip(blocks, offsets)
    ]
    for part in build_parts_from_scans(
        io.BytesIO(file_prefix), size, scans, required_headers
    ):
        position = max(part["start"], len(bom))
        stop = part["start"] + part["size"]
        slice_prefix = file_prefix[: part["heading_size"]] or bom
        while position < stop:
            block_index = bisect.bisect(offsets, position) - 1
            end = min(stop, offsets[block_index + 1])
            slice_info = {
                "split": blocks[block_index]["split"],
                "number": blocks[block_index]["number"],
                "before": slice_prefix,
            }
            yield slice_info | {
                "start": position - offsets[block_index],
                "length": end - position,
                "first_record": part["first_record"],
            }
            position, slice_prefix = end, b""


def scan_block(file: io.BufferedIOBase, start: int, stop: int) -> list[dict]:
    """Scan the lines that start within a byte range, for both initial states: outside quotes, then inside."""
    if start:
        file.seek(start - 1)
        file.readline(stop - start + 1)
    if file.tell() == 0 and file.read(3) != codecs.BOM_UTF8:
        file.seek(0)
    offset = file.tell()
    content = file.read(max(stop - file.tell(), 0))
    if (content or not start) and not content.endswith(b"\n"):
        content += file.readline()
    return _scan_lines(content, offset)


def _scan_lines(content: bytes, offset: int) -> list[dict]:
    """Scan whole lines starting at ``offset`` and return a summary for each initial quote state.

    An even-length run of quotes has no effect. An odd-length run closes a quoted field, or opens one if it starts a
    field. So an odd run at the start of a field toggles the state, and any other odd run resets it to unquoted.
    """
    data = np.frombuffer(b"\n" + content + b"\0", np.uint8)
    line_starts = np.flatnonzero(data[:-2] == _LF) + 1
    line_starts = line_starts[
        (data[line_starts] != _LF)
        & ((data[line_starts] != _CR) | (data[line_starts + 1] != _LF))
    ]
    before_runs, run_ends = np.flatnonzero(np.diff(data == _QUOTE)).reshape(-1, 2).T
    before_odd_runs = before_runs[(run_ends - before_runs) % 2 == 1]
    run_indices = np.arange(len(before_odd_runs) + 1)
    last_reset = np.maximum.accumulate(
        run_indices * np.append(False, ~np.isin(data[before_odd_runs], (_COMMA, _LF)))
    )
    cases = []
    for begins_quoted in (False, True):
        in_quotes = (
            run_indices - last_reset + (begins_quoted & (last_reset == 0))
        ) % 2 == 1
        record_starts = (
            line_starts[~in_quotes[np.searchsorted(before_odd_runs, line_starts - 1)]]
            + offset
            - 1
        )
        cases.append(
            {
                "ends_quoted": bool(in_quotes[-1]),
                "records": len(record_starts),
                "first_starts": record_starts[:2].tolist(),
            }
        )
    return cases


def build_parts_from_scans(
    file: io.IOBase,
    size: int,
    scans: list[list[dict]],
    required_headers: frozenset[str],
) -> Iterator[dict]:
    """Yield a file's parts from the ordered scans of all its blocks. Record numbers start at 0 after the header."""
    in_quotes, record_no, first_starts, boundaries = False, -1, [], [(0, 0)]
    for case in (cases[in_quotes] for cases in scans):
        if case["records"] and record_no > 0:
            boundaries.append((case["first_starts"][0], record_no))
        in_quotes, record_no, first_starts = (
            case["ends_quoted"],
            record_no + case["records"],
            (first_starts + case["first_starts"])[:2],
        )
    if len(boundaries) > 1 and not (
        len(header := file.read(first_starts[1])) == first_starts[1]
        and required_headers <= _parse_header_names(header)
    ):
        del boundaries[1:]
    for (start, record_no), stop in zip(
        boundaries, [*(start for start, _ in boundaries[1:]), size]
    ):
        yield {
            "heading_size": start and first_starts[1],
            "start": start,
            "size": stop - start,
            "first_record": record_no,
        }


def _parse_header_names(header: bytes) -> set[str]:
    try:
        records = csv.reader(
            io.StringIO(header.decode("utf-8-sig", "replace"), newline="\n"),
            strict=True,
        )
        return set(next(filter(None, records), []))
    except csv.Error:
        return set()
