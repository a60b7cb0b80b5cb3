"""Round-trip tests for CSV, JSON and the feed, using synthetic edge-case and corrupt input."""

import csv
import hashlib
import io
import itertools
import json
import os
import random
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, octet_length, spark_partition_id

from storyatlas import cli
from storyatlas.execution import materialize
from storyatlas.operators import messages, scraped_csv
from storyatlas.operators.scraped_csv import MessageLimits
from storyatlas.plans import ingest
from storyatlas.queries import ingest as queries
from storyatlas.queries.inputs import Inputs
from storyatlas.sources import archive, csv_parts, feed, filesystem, tables
from storyatlas.sources.selection import DateRange, Selection
from storyatlas.sources.store import CSV, JSON, Dataset, Store
from tests.odd_rows import CSV_HEADER, NOON
from tests.support import (
    assert_same_table,
    get_shuffle_columns,
    make_df,
    rows_of,
    write_files,
)

TEXT_FRAGMENTS = [*'",\n\r\\ \ta#[]\0\ufeff\u2028\U0001f4f7', "\r\n", "null"]


def make_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(count)
    return (
        TEXT_FRAGMENTS
        + [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(2, 7)))
            for _ in range(count)
        ]
        + ['"a",\n' * 50_000]
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parses_standard_csv_writer_output(spark, line_end):
    rows = [(i, text, text[::-1]) for i, text in enumerate(make_edge_case_texts(500))]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(
        [("", "Detail", "Header"), *rows]
    )
    parsed = scraped_csv.parse_records(
        make_df(spark, "text string", [(buffer.getvalue(),)]), "text"
    )
    assert rows_of(parsed, "record_no", "detail", "header") == rows
    assert scraped_csv.bad_records(parsed).isEmpty()


@pytest.mark.parametrize("file_format", [CSV, JSON], ids=["csv", "json"])
def test_written_files_read_back_unchanged(spark, tmp_path, file_format):
    dataset = Dataset("rows", "id int, first string, last string", file_format)
    rows = [(-1, None, None)] + [
        (i, text, text) for i, text in enumerate(make_edge_case_texts(2000))
    ]
    assert (
        rows_of(
            Store(spark, str(tmp_path)).publish(
                dataset, make_df(spark, dataset.schema, rows)
            )
        )
        == rows
    )


def test_messages_encode_and_decode_as_json_strings(spark):
    texts = ["", *make_edge_case_texts(300)]
    sent = make_df(spark, "text string", [(text,) for text in texts]).withColumn(
        "msg_value", messages.encode("text")
    )
    assert all(json.loads(value) == text for text, value in sent.collect())
    received = make_df(
        spark,
        "text string, msg_value binary",
        [(text, json.dumps(text).encode()) for text in texts],
    )
    assert all(row.payload == row.text for row in messages.decode(received).collect())


def test_undecodable_messages_get_error_status(spark):
    values_by_status = {
        "no_value": [None],
        "bad_utf8": [b'"\xff"', b'"\xed\xa0\x80"', b'"\xc0\xaf"'],
        "bad_json": [b"", b" ", b'"a', b'"a" x', b'"a","b"', b'"a"]']
        + [b"'a'", b'"\n"', b'"\\x"', b"NaN", b"01", b"{a:1}"],
        "not_string": [b"null", b"1.5", b"true", b'["a"]', b'{"a": 1, "a": 2}'],
        "ok": [b'""', b' \r\n"a"\t'],
    }
    rows = [
        (status, value)
        for status, values in values_by_status.items()
        for value in values
    ]
    decoded = messages.decode(make_df(spark, "wanted string, msg_value binary", rows))
    assert (
        decoded.filter(
            "status != wanted OR (payload IS NULL) = (status = 'ok')"
        ).collect()
        == []
    )


def test_published_archive_decodes_to_source_files(spark, folder, expected):
    files = expected.rows(
        "SELECT file_path, file_text FROM archive_files WHERE ends_with(file_path, '.csv')"
    )
    published = queries.publish_archive(spark, folder).collect()
    assert {row.file_path: row.payload for row in published} == {
        file["file_path"]: file["file_text"] for file in files
    }
    assert all(json.loads(row.msg_value) == row.payload for row in published)


def test_split_payloads_contain_each_article_exactly_once(spark, folder):
    def parse_payloads(payloads):
        readers = [
            csv.DictReader(io.StringIO(row.payload, newline=""))
            for row in payloads.collect()
        ]
        return sorted(
            sorted({"Pic_url": "", **record}.items())
            for reader in readers
            for record in reader
        )

    articles = tables.read_table(
        spark, f"{folder}/articles.parquet", tables.ARTICLES_SCHEMA
    )
    unsplit = scraped_csv.rows_to_payloads(articles)
    split = scraped_csv.rows_to_payloads(articles, MessageLimits(records=2))
    assert split.count() > unsplit.count()
    assert (
        parse_payloads(split)
        == parse_payloads(unsplit)
        == parse_payloads(queries.rows_to_messages(spark, folder))
    )


def test_skewed_source_payloads_respect_record_and_byte_limits(spark):
    length_expr = "CASE WHEN id % 1000 = 0 THEN 3000 WHEN id < 6000 THEN int(id * id % 700) ELSE 1 END"
    articles = spark.range(18_000).selectExpr(
        "id AS article_id",
        "IF(id % 3 = 0, 'large.csv', string(id % 500)) AS source_path",
        "int(id) AS row_no",
        f"""repeat('é"\\n', {length_expr}) AS detail""",
        *(
            f"IF(id % 7 = 0, 'x', NULL) AS {name}"
            for name in scraped_csv.HEADER_TO_COLUMN.values()
            if name != "detail"
        ),
    )
    payloads = scraped_csv.rows_to_payloads(
        articles, MessageLimits(records=25, bytes=10_000)
    )
    sent = payloads.withColumn("msg_value", messages.encode("payload")).collect()
    batches = [
        [
            int(record[""])
            for record in csv.DictReader(io.StringIO(row.payload, newline=""))
        ]
        for row in sent
    ]
    assert sorted(row_no for batch in batches for row_no in batch) == list(
        range(18_000)
    )
    assert max(map(len, batches)) == 25
    oversized = [
        batch for batch, row in zip(batches, sent) if len(row.msg_value) > 10_000
    ]
    assert sorted(oversized) == [[row_no] for row_no in range(0, 18_000, 1_000)]


def test_side_outputs_contain_accepted_and_quarantined_records(spark, folder, expected):
    inputs = Inputs(spark, folder)
    validated_store = inputs.new_store()
    decoded_store = inputs.new_store()
    ingest.validate_articles(
        inputs.table("articles", tables.ARTICLES_SCHEMA), validated_store
    )
    ingest.decode_messages(inputs.deliveries, decoded_store)
    validation_sql = (
        "article_id, detail FROM articles JOIN validate_articles USING (article_id)"
    )
    quarantine = spark.read.parquet(
        f"{validated_store.current_folders()[0]}/quarantine"
    )
    for output_df, sql in (
        (
            validated_store.read(ingest.ACCEPTED),
            f"SELECT publication_date AS creation_date, {validation_sql} WHERE accepted",
        ),
        (quarantine, f"SELECT problems, {validation_sql} WHERE NOT accepted"),
        (
            decoded_store.read(ingest.UNDECODABLE),
            """SELECT DISTINCT message_id, status, msg_value
               FROM decode_messages JOIN feed_messages USING (message_id) WHERE status != 'ok'""",
        ),
    ):
        expected_table = expected.sql(sql)
        assert len(expected_table) > 0
        assert_same_table(
            output_df.select(*expected_table.column_names).toArrow(), expected_table
        )


def test_exported_articles_are_partitioned_by_year_day_and_section(spark, tmp_path):
    cases = [
        (" Home/News", "2024-01-31"),
        ("home-news", "2024-01-31"),
        (None, "2023-12-01"),
        ("Sport", "soon"),
    ]
    rows = [
        (n, None, n, "h", "s", "d", "l", *case, None, None)
        for n, case in enumerate(cases)
    ]
    articles = make_df(spark, tables.ARTICLES_SCHEMA, rows)
    ingest.export_articles(articles, Store(spark, str(tmp_path)))
    row_counts = {
        "/".join(file.parts[-4:-1]): len(file.read_text().splitlines()) - 1
        for file in tmp_path.rglob("*.csv")
    }
    assert row_counts == {
        "year=2024/day=2024-01-31/section=home-news": 2,
        "year=2023/day=2023-12-01/section=other": 1,
        "year=undated/day=undated/section=sport": 1,
    }


def test_read_archive_finds_all_csv_files_on_any_filesystem(reach, tmp_path):
    spark, base_uri = reach
    names = [
        "a.csv",
        "_b.csv",
        ".c.csv",
        "_old/2024/2024-01-02/d.csv",
        ".hidden/day=1/e.csv",
        "_old/.deep/f.csv",
    ]
    names += [
        "_old/_g.csv",
        "_x=1/h.csv",
        "_metadata.csv",
        "x/_spark_metadata/i.csv",
        "2024/{j},[k]*/a b%20é+.csv",
    ]
    files = {
        name: f"\ufeff{CSV_HEADER}0,{i},s,d,l,c,\r\n" for i, name in enumerate(names)
    }
    files |= dict.fromkeys(["empty.csv", "_old/empty.csv", "_empty.csv"], "")
    write_files(
        tmp_path / "_root [1]",
        files | {"x/unfinished.csv.tmp": CSV_HEADER, "_notes.txt": "no CSV"},
    )
    (tmp_path / "_root [1]" / "nothing here").mkdir()
    for name in files:
        os.utime(tmp_path / "_root [1]" / name, (NOON.timestamp() + 0.0004,) * 2)
    archive_df = archive.read_archive(spark, f"{base_uri}/_root [1]")
    expected_df = make_df(
        spark,
        tables.ARCHIVE_FILES_SCHEMA,
        [(name, NOON, text) for name, text in files.items()],
    )
    for transform in (
        lambda df: df,
        scraped_csv.parse_archive,
        ingest.archive_messages,
    ):
        assert rows_of(transform(archive_df)) == rows_of(transform(expected_df))
    parts = archive.read_archive_in_parts(spark, f"{base_uri}/_root [1]", part_bytes=60)
    assert rows_of(scraped_csv.parse_archive(parts)) == rows_of(
        scraped_csv.parse_archive(expected_df)
    )
    assert (
        "content"
        not in archive_df.select("file_path")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


@pytest.mark.parametrize("name", ["a b%20é.csv", "_hidden.csv"])
def test_single_file_read_infers_date_from_parent_folder(reach, tmp_path, name):
    spark, base_uri = reach
    write_files(
        tmp_path,
        {
            f"2024/2024-01-02/{filename}": CSV_HEADER + "0,h,s,d,l,c,\r\n"
            for filename in (name, "other.csv")
        },
    )
    articles = archive.read_articles(spark, f"{base_uri}/2024/2024-01-02/{name}", "csv")
    assert rows_of(articles, "article_id", "publication_date") == [
        (f"2024-01-02/{name}#0", date(2024, 1, 2))
    ]


def test_date_range_filters_files_by_folder_date(reach, tmp_path):
    spark, base_uri = reach
    in_range = [
        "2023/2023-12-31/a.csv",
        "2024/2024-01-01/_b.csv",
        "2023/2024-01-02/wrong year.csv",
    ]
    in_range += [
        "_old/2024-01-01/c.csv",
        "2024/2024-01-02/.retry/d.csv",
        "2024/2024-01-02/2020-05-05/e.csv",
    ]
    in_range += ["2023-02-30/2024-01-01/f.csv"]
    earlier = ["2023/2023-12-30/a.csv"]
    later = ["2024/2024-01-03/a.csv", "2024/2024-01-03/2024-01-01/b.csv"]
    undated = [
        "a.csv",
        "2024/2024-01-01.csv",
        "2024/x2024-01-01/a.csv",
        "2024/2024-01-011/a.csv",
        "2023-02-30/a.csv",
    ]
    files = {
        name: f"{CSV_HEADER}0,{name},s,d,l,c,\n"
        for name in in_range + earlier + later + undated
    }
    write_files(tmp_path / "1999-09-09", files)

    def read_files(date_range: DateRange, path: str = "") -> list[tuple]:
        return rows_of(
            archive.read_archive(spark, f"{base_uri}/1999-09-09/{path}", date_range),
            "file_path",
            "file_text",
        )

    cross_year_range = DateRange(date(2023, 12, 31), date(2024, 1, 2))
    names_by_range = {
        DateRange(last=date(2023, 12, 30)): earlier,
        cross_year_range: in_range,
        DateRange(date(2024, 1, 3)): later,
    }
    for date_range, names in names_by_range.items():
        assert read_files(date_range) == [(name, files[name]) for name in sorted(names)]
    assert read_files(cross_year_range, in_range[0]) == [
        ("2023-12-31/a.csv", files[in_range[0]])
    ]
    assert (
        read_files(cross_year_range, later[0])
        == read_files(DateRange(date(2030, 1, 1)))
        == []
    )


def test_listing_prunes_folders_outside_date_range(spark, tmp_path):
    write_files(
        tmp_path,
        {
            f"2024/2024-01-{day:02d}/{name}.csv": CSV_HEADER
            for day in range(1, 21)
            for name in "ab"
        },
    )
    base_uri = filesystem.qualify_path(spark, str(tmp_path))
    visited = []
    selection = Selection(base_uri, ".csv", DateRange(date(2024, 1, 20)))
    files = list(
        filesystem.walk(
            spark,
            base_uri,
            lambda *entry: visited.append(entry) or selection.wants(*entry),
        )
    )
    assert len(files) == sum(not is_folder for _, is_folder in visited) == 2
    with pytest.raises(ValueError, match="comes after"):
        DateRange(date(2024, 1, 2), date(2024, 1, 1))


def test_empty_archive_returns_no_rows_and_missing_paths_raise(reach, tmp_path):
    spark, base_uri = reach
    assert archive.read_archive(spark, base_uri).collect() == []
    with pytest.raises(FileNotFoundError):
        archive.read_archive(spark, f"{base_uri}/absent")
    write_files(tmp_path, {"stays.csv": CSV_HEADER, "vanishes.csv": CSV_HEADER})
    spark.conf.set("spark.sql.files.ignoreMissingFiles", "true")
    try:
        archive_df = archive.read_archive(spark, base_uri)
        (tmp_path / "vanishes.csv").unlink()
        with pytest.raises(Exception, match="vanishes.csv"):
            archive_df.collect()
    finally:
        spark.conf.unset("spark.sql.files.ignoreMissingFiles")


@pytest.mark.parametrize("part_bytes", [2, 37])
def test_files_split_on_record_boundaries_for_any_block_size(spark, part_bytes):
    rng, rows = random.Random(part_bytes), []
    fragments = [*'"""",,\n\n\ré1', "\r\n", "\n7,", '\n7,"a\n",b\n', ',"']
    for i in range(300):
        prefix = rng.choice(["", "\ufeff", "\ufeff\r\n\n", "\n\ufeff"]) + rng.choice(
            [",", '"\n",', "x"]
        )
        content = (
            f'{prefix}"Header",Detail\n{"".join(rng.choices(fragments, k=60))}'.encode()
        )
        offsets = range(0, len(content), part_bytes)
        scans = [
            csv_parts.scan_block(io.BytesIO(content), start, start + part_bytes)
            for start in offsets
        ]
        rows.append((False, f"{i}.csv", content.decode(), 0))
        for part in csv_parts.build_parts_from_scans(
            io.BytesIO(content), len(content), scans, scraped_csv.REQUIRED_HEADERS
        ):
            text = (
                content[: part["heading_size"]]
                + content[part["start"] :][: part["size"]]
            )
            rows.append((True, f"{i}.csv", text.decode(), part["first_record"]))
    assert len(rows) > 3 * 300
    files = make_df(
        spark,
        "is_part boolean, file_path string, file_text string, first_record bigint",
        rows,
    )
    whole_files, parts = (
        files.filter(col("is_part") == is_part).drop("is_part")
        for is_part in (False, True)
    )
    assert rows_of(scraped_csv.parse_archive(parts)) == rows_of(
        scraped_csv.parse_archive(whole_files)
    )


def test_large_file_is_read_in_parallel_without_shuffling_content(spark, tmp_path):
    buffer = io.StringIO()
    texts = make_edge_case_texts(20_000)
    csv.writer(buffer).writerows(
        [
            ("", "Detail", "Header"),
            *((n, text, text[::-1]) for n, text in enumerate(texts)),
        ]
    )
    files = {
        "2024-01-02/large.csv": buffer.getvalue() + '1,"open\n',
        "small.csv": CSV_HEADER,
        "page.csv": "<p>\n" * 50_000,
    }
    root = write_files(tmp_path, files)
    parts = archive.read_archive_in_parts(spark, root, part_bytes=50_000)
    parts_with_task = parts.withColumn("task", spark_partition_id())
    file_stats = rows_of(
        parts_with_task.groupBy("file_path").agg(F.count("*"), count_distinct("task"))
    )
    assert (
        file_stats[0][1] > 5
        and file_stats[0][2] > 1
        and [row[1] for row in file_stats[1:]] == [1, 1]
    )
    parsed = scraped_csv.parse_archive(parts)
    assert not {"content", "file_text"} & {
        name for columns in get_shuffle_columns(parsed) for name in columns
    }
    assert rows_of(parsed) == rows_of(
        scraped_csv.parse_archive(archive.read_archive(spark, root))
    )


@pytest.fixture
def small_splits(spark):
    settings = {
        "spark.sql.files.maxPartitionBytes": "997",
        "spark.sql.files.openCostInBytes": "1",
    }
    settings["spark.sql.execution.arrow.maxRecordsPerBatch"] = "50"
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_split_read_matches_whole_file_read_on_any_filesystem(
    reach, tmp_path, small_splits
):
    spark, base_uri = reach
    rng, files = random.Random(3), {}
    fragments = [
        text.encode()
        for text in [*'"""",,\n\n\ré1\ufeff', "\r\n", "\n7,", '\n7,"a\n",b\n', ',"']
    ] + [b"\xff"]
    prefixes = ["", "\ufeff", "\ufeff\r\n\n", "\ufeff\ufeff", "\n" * 200]
    for i, (prefix, suffix) in enumerate(
        itertools.product(prefixes, [b"x", b"\n", b',"open', b',"open\n'])
    ):
        body = b"".join(rng.choices(fragments, k=rng.choice([80, 900])))
        files[f"_[{i}]/_a b.csv"] = (
            f'{prefix},"Header",Detail\n'.encode() + body + suffix
        )
    files["one record.csv"] = (
        b',Header,Detail\n0,h,d\n1,h,"' + b"a line\n" * 500 + b'"\n2,h,d'
    )
    write_files(
        tmp_path,
        files
        | {
            "page.csv": "\ufeff" + "<p>\r\n" * 500,
            "empty.csv": "",
            "small.csv": CSV_HEADER,
        },
    )
    parts = materialize(
        archive.read_archive_in_parts(spark, base_uri, part_bytes=150).coalesce(3)
    )
    whole_files = archive.read_archive(spark, str(tmp_path))
    assert rows_of(scraped_csv.parse_archive(parts)) == rows_of(
        scraped_csv.parse_archive(whole_files)
    )
    part_counts = dict(rows_of(parts.groupBy("file_path").count()))
    assert (
        max(part_counts.values()) > 8
        and part_counts["one record.csv"] == 2
        and part_counts["page.csv"] == 1
    )


def test_only_selected_files_are_opened(reach, tmp_path):
    spark, base_uri = reach
    files = {
        name: CSV_HEADER + f"0,{name},s,d,l,c,\n"
        for name in ("old/a.csv", "new/a.csv", "new/_b.csv", "new/c.csv")
    }
    files |= {"new/empty.csv": "", "old/large.csv": CSV_HEADER + "0,h,s,d,l,c,\n" * 99}
    write_files(tmp_path, files)
    listed_archive = archive.ListedArchive.at(spark, base_uri, part_bytes=500)
    assert rows_of(listed_archive.listing(), "file_path") == [
        (name,) for name in sorted(files)
    ]
    for name in ("old/a.csv", "old/large.csv"):
        (tmp_path / name).unlink()
    selected = make_df(
        spark, "file_path string", [("new/_b.csv",), ("new/a.csv",), ("new/empty.csv",)]
    )
    assert rows_of(listed_archive.parts(selected), "file_path", "file_text") == [
        (n, files[n]) for (n,) in rows_of(selected)
    ]
    assert listed_archive.parts(selected.limit(0)).collect() == []


def test_split_lines_raises_if_file_changed_since_listing(spark):
    lines = spark.range(1).selectExpr(
        "'grown.csv' AS path", "0L AS split", "',Header,Detail' AS value"
    )
    with pytest.raises(Exception, match="grown.csv has changed"):
        csv_parts.split_lines(
            lines,
            make_df(spark, "path string, size bigint", [("grown.csv", 9)]),
            5,
            frozenset(),
        )


def test_publishing_file_in_parts_preserves_articles(spark, tmp_path):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [
            ("", "Header", "Detail"),
            *((n, n, text) for n, text in enumerate(make_edge_case_texts(900))),
        ]
    )
    root = write_files(tmp_path / "tree", {"large.csv": buffer.getvalue()})
    topic = str(tmp_path / "topic")
    cli.main(
        [
            "publish-archive",
            "--archive",
            root,
            "--topic",
            topic,
            "--part-bytes",
            "1000",
        ],
        spark,
    )
    sent = spark.read.parquet(topic)
    *regular_sizes, (largest_size,) = rows_of(
        messages.decode(sent).select(octet_length("payload").alias("bytes"))
    )
    assert len(regular_sizes) > 5 and regular_sizes[-1][0] < 1_200 < largest_size
    expected_df = scraped_csv.good_records(
        scraped_csv.parse_archive(archive.read_archive(spark, root))
    )
    columns = scraped_csv.ARTICLE_COLUMNS
    assert rows_of(ingest.feed_articles(sent), *columns) == rows_of(
        expected_df, *columns
    )


def test_manifest_matches_hand_computed_values(reach, tmp_path):
    spark, base_uri = reach
    mixed_csv = '\ufeff\r\n,"Detail",Header,"a ""b"""\r\n0,"é\n",h,\nx,d,h,\n1,d\n\n2,d,h,\n3,d,h,"open'
    custom_header = ["", "Detail", "Header", 'a "b"']
    standard_header = CSV_HEADER.strip().split(",")
    cases = {
        ".cache/b.csv": (mixed_csv, ".cache/b.csv", "read", custom_header, 2, 3),
        "a.csv": (mixed_csv, ".cache/b.csv", "read", custom_header, 2, 3),
        "a.CSV": (mixed_csv, ".cache/b.csv", "not_csv", None, 0, 0),
        "_heading.csv": (CSV_HEADER, "_heading.csv", "read", standard_header, 0, 0),
        "_SUCCESS": ("", "_SUCCESS", "not_csv", None, 0, 0),
        "x/empty.csv": ("", "_SUCCESS", "empty_file", None, 0, 0),
        "x/blank.csv": ("\ufeff\r\n", "x/blank.csv", "empty_file", None, 0, 0),
        "x/page.csv._COPYING_": ("<html>", "x/page.csv", "not_csv", None, 0, 0),
        "x/page.csv": ("<html>", "x/page.csv", "bad_header", None, 0, 0),
    }
    cases = {
        name: (text.encode(), *metadata) for name, (text, *metadata) in cases.items()
    }
    cases["x/latin.csv"] = (
        CSV_HEADER.encode() + b"0,caf\xe9,,,,,",
        "x/latin.csv",
        "read",
        standard_header,
        1,
        0,
    )
    write_files(
        tmp_path / "tree", {name: content for name, (content, *_) in cases.items()}
    )
    manifest = ingest.write_manifest(
        f"{base_uri}/tree", Store(spark, str(tmp_path / "out"))
    )
    assert rows_of(manifest) == [
        (name, len(content), hashlib.sha256(content).hexdigest(), *metadata)
        for name, (content, *metadata) in sorted(cases.items())
    ]


def test_csv_gazetteer_drops_rows_with_missing_values(spark, tmp_path):
    write_files(
        tmp_path, {"places.csv": ",Locations,Seat No.\n0,The  Vale,1\n1,Elm,\n"}
    )
    gazetteer = archive.read_gazetteer(
        spark, f"{tmp_path}/places.csv", archive.read_lexicon(spark)
    )
    assert rows_of(gazetteer.names, "name", "label") == [("the vale", "vale")]


def test_folder_topic_assigns_unique_message_ids(spark, tmp_path):
    topic = feed.FolderTopic(str(tmp_path / "topic"))
    for _ in range(2):
        ingest.publish_payloads(
            make_df(spark, "payload string", [("a",), ("a",), ("b",)]), topic
        )
    assert spark.read.parquet(topic.path).select("message_id").distinct().count() == 6


def test_kafka_uri_parsing_and_record_conversion(spark):
    assert feed.open_topic("kafka://a:9092,b:9092/news") == feed.KafkaTopic(
        "a:9092,b:9092", "news"
    )
    with pytest.raises(ValueError):
        feed.open_topic("kafka://a:9092")
    rows = [
        (partition, offset, NOON, b"") for partition in range(3) for offset in range(3)
    ]
    records = make_df(
        spark, "partition int, offset bigint, timestamp timestamp, value binary", rows
    )
    received = feed.from_kafka_records(records)
    assert (
        ", ".join(" ".join(column) for column in received.dtypes)
        == tables.FEED_MESSAGES_SCHEMA
    )
    assert received.select("message_id").distinct().count() == len(rows)
