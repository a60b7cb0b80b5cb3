"""Parse scraped CSV files into article rows, and serialize articles back to CSV."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    expr,
    isnull,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_extract,
    substring_index,
    when,
)

from storyatlas.functions import csv_text, dates
from storyatlas.operators.skew import with_group_stats

# Maps the scraper's CSV headers to column names, in file order after the unnamed row number field.
HEADER_TO_COLUMN = {
    "Header": "header",
    "Summary": "summary",
    "Detail": "detail",
    "Link": "link",
    "Category": "category",
    "CreationDate": "creation_date",
    "Pic_url": "pic_url",
}
REQUIRED_HEADERS = frozenset({"Header", "Detail"})
ARTICLE_COLUMNS = ("row_no", *HEADER_TO_COLUMN.values())
ARTICLE_FIELDS = (
    "row_no int, header string, summary string, detail string, link string, category string, "
    "creation_date date, pic_url string"
)
WHOLE_FILE_RECORD_NO = -1
SUFFIX = ".csv"

_ROWS_PER_BUCKET = 5_000
# Per-message overhead: the full header row (including Pic_url), its escaped newline, and two quotes.
_ENVELOPE_BYTES = len("," + ",".join(HEADER_TO_COLUMN)) + 4


@dataclass(frozen=True)
class MessageLimits:
    """Maximum record count and encoded message size in bytes for a payload."""

    records: int = 25
    bytes: int = 1_000_000

    def __post_init__(self) -> None:
        if self.records < 1 or self.bytes <= _ENVELOPE_BYTES:
            raise ValueError(
                f"A message needs room for one record and more than {_ENVELOPE_BYTES} bytes."
            )


def file_text(content_column: str) -> Column:
    """Decode a file's bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(col(content_column).cast("string"))


def parse_records(files: DataFrame, text_column: str) -> DataFrame:
    """Parse each file's text into one row per record after the header, including invalid records.

    Adds ``record_no``, the article columns, and ``reason`` and ``rejected_text`` for rejected rows.
    Each file is parsed using its own header. A rejected file produces a single row with a
    ``record_no`` of -1 and the reason ``empty_file`` or ``bad_header``; a record may be rejected for
    ``open_quote``, ``field_count`` or ``bad_row_no``.
    """
    return _explode_records(
        _with_csv_header(files, text_column),
        text_column,
        files.drop(text_column).columns,
    )


def compute_file_stats(files: DataFrame, text_column: str) -> DataFrame:
    """Compute ``status, field_names, good_records, bad_records`` per file, keyed by all columns but ``text_column``.

    The status is ``read``, or the reason :func:`parse_records` rejects the entire file. A rejected file has
    null field names and zero records.
    """
    group_columns = [*files.drop(text_column).columns, "status", "field_names"]
    files_with_header = _with_csv_header(files, text_column).selectExpr(
        "*",
        "coalesce(reason, 'read') AS status",
        "nvl2(reason, NULL, names) AS field_names",
    )
    return (
        _explode_records(
            files_with_header, text_column, group_columns, with_heading=True
        )
        .groupBy(group_columns)
        .agg(
            expr(
                f"count_if(record_no != {WHOLE_FILE_RECORD_NO} AND reason IS NULL) AS good_records"
            ),
            expr(
                f"count_if(record_no != {WHOLE_FILE_RECORD_NO} AND reason IS NOT NULL) AS bad_records"
            ),
        )
    )


def _with_csv_header(files: DataFrame, text_column: str) -> DataFrame:
    """Add the field ``names`` from each file's header row, and the ``reason`` for rejecting the file, if any."""
    has_required_headers = " AND ".join(
        f"array_contains(names, '{name}')" for name in sorted(REQUIRED_HEADERS)
    )
    reason = f"""CASE WHEN heading IS NULL OR heading = array('') THEN 'empty_file'
        WHEN NOT ({has_required_headers}) THEN 'bad_header' END"""
    return (
        files.withColumn(
            "heading", csv_text.split_fields(csv_text.first_record(text_column))
        )
        .selectExpr(
            "*",
            f"transform(heading, field -> coalesce({csv_text.unquote('field')}, '')) AS names",
        )
        .selectExpr("*", f"{reason} AS reason")
    )


def _explode_records(
    files: DataFrame,
    text_column: str,
    passthrough_columns: list[str],
    with_heading: bool = False,
) -> DataFrame:
    """Explode files into :func:`parse_records` rows. ``with_heading`` also keeps the header, as ``record_no`` -1."""
    field_indices = ", ".join(
        f"int(array_position(names, '{header}')) - 1" for header in HEADER_TO_COLUMN
    )
    files = files.selectExpr(
        *passthrough_columns,
        text_column,
        "size(names) AS width",
        f"array({field_indices}) AS slots",
        "reason",
    )
    records = when(isnull("reason"), csv_text.records(text_column)).otherwise(
        array(text_column)
    )
    row_no = f"try_cast(regexp_extract({csv_text.unquote('fields[0]')}, r'\\A[0-9]{{1,9}}\\z', 0) AS int)"
    reason = coalesce(
        "reason",
        when(csv_text.has_unclosed_quote(element_at("fields", -1)), "open_quote"),
        expr(
            "CASE WHEN size(fields) != width THEN 'field_count' WHEN row_no IS NULL THEN 'bad_row_no' END"
        ),
    )
    field_exprs = [
        f"{csv_text.unquote(f'get(fields, slots[{i}])')} AS {name}"
        for i, name in enumerate(HEADER_TO_COLUMN.values())
    ]
    return (
        files.select(
            *passthrough_columns,
            "width",
            "slots",
            "reason",
            posexplode(records).alias("position", "record"),
        )
        .filter(f"{with_heading} OR position > 0 OR reason IS NOT NULL")
        # Explode a single-element array so that downstream filters on reason do not re-evaluate the split.
        .withColumn("fields", explode(array(csv_text.split_fields("record"))))
        .selectExpr(
            "*", "position - 1 AS record_no", f"{row_no} AS row_no", *field_exprs
        )
        .withColumns(
            {"reason": reason, "creation_date": dates.parse_iso_date("creation_date")}
        )
        .selectExpr(
            *passthrough_columns,
            "record_no",
            *ARTICLE_COLUMNS,
            "reason",
            "nvl2(reason, record, NULL) AS rejected_text",
        )
    )


def good_records(parsed_records: DataFrame) -> DataFrame:
    """Return the records that parsed successfully."""
    return parsed_records.filter("reason IS NULL").drop("reason", "rejected_text")


def bad_records(parsed_records: DataFrame) -> DataFrame:
    """Return the rejected records and files, with their raw text."""
    return parsed_records.filter("reason IS NOT NULL").drop(*ARTICLE_COLUMNS)


def filter_csv_files(archive: DataFrame) -> DataFrame:
    """Return the completed CSV files in an archive, identified by their suffix."""
    return archive.filter(col("file_path").endswith(SUFFIX))


def parse_archive(archive: DataFrame) -> DataFrame:
    """Parse ``file_path, modified_at, file_text`` rows, adding ``file_section`` and ``folder_date``.

    A missing or invalid ``creation_date`` falls back to the folder date. Rows that are file chunks
    have a ``first_record`` offset, which is added to their record numbers.
    """
    files = filter_csv_files(archive).withColumns(
        {
            "file_section": regexp_extract(
                substring_index("file_path", "/", -1), r"(?s)(.*)\.csv", 1
            ),
            "folder_date": dates.parse_folder_date("file_path"),
        }
    )
    records = parse_records(files, "file_text").withColumn(
        "creation_date", coalesce("creation_date", "folder_date")
    )
    if "first_record" not in archive.columns:
        return records
    return records.withColumn("record_no", expr("int(first_record + record_no)")).drop(
        "first_record"
    )


def as_articles(records: DataFrame, source_column: str) -> DataFrame:
    """Add the ``article_id`` and ``publication_date`` that downstream operators expect to valid records."""
    return records.selectExpr(
        "*",
        f"struct({source_column}, record_no) AS article_id",
        "creation_date AS publication_date",
    )


def _assign_payload_parts(lines: DataFrame, limits: MessageLimits) -> DataFrame:
    """Assign ``part`` so that each ``source, part`` group is within the limits or contains a single line.

    Large sources are first hashed into buckets to avoid skewed window partitions. Each bucket is batched by
    record count. Oversized batches are split by bytes, with headroom for the line that crosses each boundary.
    """
    byte_budget = limits.bytes - _ENVELOPE_BYTES
    order_by = "ORDER BY row_no, article_id"
    batch_window = "PARTITION BY source, bucket, run"
    return (
        with_group_stats(lines, lines.groupBy("source").count(), ["source"], "count")
        .selectExpr(
            "*",
            f"pmod(xxhash64(article_id), ceil(count / {max(_ROWS_PER_BUCKET, limits.records)})) AS bucket",
            "octet_length(to_json(array(line || picture))) AS bytes",
        )
        .withColumn(
            "number",
            expr(f"row_number() OVER (PARTITION BY source, bucket {order_by}) - 1"),
        )
        .withColumn("run", expr(f"number DIV {limits.records}"))
        .selectExpr(
            "*",
            f"sum(bytes) OVER ({batch_window}) <= {byte_budget} AS fits",
            f"IF(2 * bytes <= {byte_budget}, bytes, 0) AS shared",
        )
        .withColumn(
            "part",
            expr(f"""struct(bucket, run, CASE
                WHEN fits THEN 0
                WHEN shared = 0 THEN -row_number() OVER ({batch_window} {order_by})
                ELSE (sum(shared) OVER ({batch_window} {order_by}) - shared) DIV ({byte_budget} + 1 - max(shared) OVER ({batch_window}))
            END AS piece)"""),
        )
    )


def rows_to_payloads(
    articles: DataFrame, limits: MessageLimits | None = None
) -> DataFrame:
    """Serialize stored articles into one CSV payload per source file.

    Returns ``first_article_id, source_path, records, payload``. An article without a source file
    gets its own payload. By default a payload is as large as its source file; pass ``limits`` to
    split it and stay under a broker's message size limit. Only a single oversized record can
    exceed the limits, and it gets its own payload.
    """
    quoted_columns = {
        name: csv_text.quote(col(name).cast("string")) for name in ARTICLE_COLUMNS
    }
    quoted_pic_url = quoted_columns.pop("pic_url")
    lines = articles.select(
        "article_id",
        "row_no",
        "pic_url",
        expr(
            "struct(source_path, nvl2(source_path, NULL, article_id) AS lone_article) AS source"
        ),
        concat_ws(",", *quoted_columns.values()).alias("line"),
        quoted_pic_url.alias("picture"),
        lit(0).alias("part"),
    )
    if limits is not None:
        lines = _assign_payload_parts(lines, limits)
    header_row = "," + ",".join(list(HEADER_TO_COLUMN)[:-1])
    records = r"transform(lines, entry -> entry.line || IF(has_picture, ',' || entry.picture, '') || '\n')"
    return (
        lines.groupBy("source", "part")
        .agg(
            expr("min(article_id) AS first_article_id"),
            expr("count(*) AS records"),
            expr("count(pic_url) > 0 AS has_picture"),
            expr(
                "sort_array(collect_list(struct(row_no, article_id, line, picture))) AS lines"
            ),
        )
        .selectExpr(
            "first_article_id",
            "source.source_path",
            "records",
            rf"concat('{header_row}', IF(has_picture, ',Pic_url', ''), '\n', array_join({records}, '')) AS payload",
        )
    )
