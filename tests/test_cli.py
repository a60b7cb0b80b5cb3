import json
from pathlib import Path

import pytest

from storyatlas import cli
from storyatlas.plans.updates import LEDGER
from storyatlas.sources.store import Store
from tests.odd_rows import CSV_HEADER
from tests.support import rows_of, write_files

# A synthetic archive covering both CSV layouts, with one malformed record.
ARCHIVE = {
    "2023/2023-04-07/national.csv": CSV_HEADER
    + '0,Flood plan,Soon,"KARACHI: Officials met on Thursday.\nPublished in Example, April 7th, 2023\n",l0,national,\n'
    + "1,No place,Soon,Nothing happened,l1,national,2023-04-07\n"
    + "2,cut short\n",
    "2023/2023-04-11/front.csv": ",Header,Summary,Detail,Link,Category,Pic_url\n"
    + "0,Rail,Soon,Lahore rail,l2,front,p.jpg\n",
    "2023/2023-04-11/empty.csv": "",
}


@pytest.fixture
def paths(tmp_path):
    write_files(tmp_path, {"places.csv": "Locations\nKarachi\nLahore\n"})
    return {
        "--archive": write_files(tmp_path / "archive", ARCHIVE),
        "--gazetteer": str(tmp_path / "places.csv"),
        "--topic": str(tmp_path / "topic"),
        "--output": str(tmp_path / "output"),
    }


def run(spark, command: str, paths: dict[str, str], *extra_args: str) -> None:
    options = [
        part
        for flag, path in paths.items()
        if flag in cli.COMMANDS[command].options
        for part in (flag, path)
    ]
    cli.main([command, *options, *extra_args], spark)


def test_backfill_processes_archive_by_date_range(spark, paths):
    store = Store(spark, paths["--output"])
    run(spark, "enrich-new-files", paths, "--since", "2023-04-08")
    assert rows_of(store.read(LEDGER), "file_path") == [
        (name,) for name in sorted(ARCHIVE)[1:]
    ]
    run(spark, "enrich-new-files", paths, "--until", "2023-04-11")
    assert rows_of(store.read(LEDGER), "file_path", "located") == list(
        zip(sorted(ARCHIVE), [1, 0, 1])
    )


def test_enrich_archive_writes_nested_json(spark, paths, tmp_path):
    run(spark, "enrich-archive", paths, "--recipe", "keywords")
    lines = [
        line
        for file in tmp_path.glob("output/*/records/*.json")
        for line in file.read_text().splitlines()
    ]
    first, second = sorted(map(json.loads, lines), key=lambda record: record["link"])
    assert first == {
        "file_path": "2023/2023-04-07/national.csv",
        "record_no": 0,
        "focus_location": "karachi",
        "focus_time": "2023-04-06",
        "creation_date": "2023-04-07",
        "header": {"text": "Flood plan"},
        "summary": {"text": "Soon"},
        "details": {"text": "KARACHI: Officials met on Thursday.\n"},
        "link": "l0",
        "category": "national",
        "picture": None,
        "topics": ["karachi", "met", "officials"],
    }
    assert (second["focus_location"], second["focus_time"], second["picture"]) == (
        "lahore",
        "2023-04-11",
        "p.jpg",
    )
    quarantine = spark.read.parquet(str(tmp_path / "output/*/quarantine"))
    assert rows_of(quarantine, "reason", "rejected_text") == [
        ("empty_file", ""),
        ("field_count", "2,cut short"),
    ]


def read_current_records(spark, paths, capsys) -> list[dict]:
    """Read the current records directly from the JSON files, as an external consumer would."""
    run(spark, "current", paths)
    files = [
        file
        for folder in capsys.readouterr().out.splitlines()
        for file in Path(folder).glob("records/*.json")
    ]
    records = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    return sorted(records, key=lambda record: record["link"])


def test_external_readers_see_no_duplicates_after_rerun(spark, paths, capsys):
    for _ in range(2):
        run(spark, "enrich-archive", paths, "--recipe", "keywords")
    assert [
        record["link"] for record in read_current_records(spark, paths, capsys)
    ] == ["l0", "l2"]


def test_handles_lowercase_places_free_form_dates_and_nonstandard_footers(
    spark, paths, tmp_path, capsys
):
    training_csv = (
        CSV_HEADER + "0,h,s,Floods hit Lahore again. Crews left Lahore,l,c,\n"
    )
    training_dir = write_files(tmp_path / "examples", {"a.csv": training_csv})
    body = "storms hit lahore a fortnight ago\nPrinted on March 1, 2023\n"
    paths["--archive"] = write_files(
        tmp_path / "lower", {"a.csv": f'{CSV_HEADER}0,h,s,"{body}",l0,c,2023-04-20\n'}
    )
    tagger_args = ["--tagger", str(tmp_path / "tagger")]
    cli.main(
        [
            "fit-tagger",
            "--articles",
            training_dir,
            "--format",
            "csv",
            "--output",
            tagger_args[1],
        ],
        spark,
    )
    options = ["--recipe", "keywords", "--dates", "free", "--footer", "position"]
    for command, extra_args in (("enrich-archive", options), ("extract-archive", [])):
        run(spark, command, paths, *tagger_args, *extra_args)
        (record,) = read_current_records(spark, paths, capsys)
        assert (record["focus_location"], record["focus_time"]) == (
            "lahore",
            "2023-04-06",
        )
        assert record["details"]["text"] == "storms hit lahore a fortnight ago\n"
    assert record["details"]["tags"] == [
        {"phrase": "a fortnight ago", "char_offset": 18, "tag_date": "2023-04-06"}
    ]
    for extra_args, place in ((tagger_args, "lahore"), ([], "NULL")):
        run(
            spark,
            "locate",
            paths,
            "--articles",
            paths["--archive"],
            "--format",
            "csv",
            "--show",
            "1",
            *extra_args,
        )
        assert f"a.csv#0|{place}|" in capsys.readouterr().out.replace(" ", "")


def test_locate_prints_locations_for_csv_articles(spark, paths, capsys):
    run(
        spark,
        "locate",
        paths,
        "--articles",
        paths["--archive"],
        "--format",
        "csv",
        "--show",
        "5",
    )
    assert "2023/2023-04-11/front.csv#0|lahore|" in capsys.readouterr().out.replace(
        " ", ""
    )


def test_query_command_writes_result(spark, paths, folder, tmp_path, expected):
    run(spark, "query", paths, "strip_footer", "--tables", folder)
    output_df = spark.read.parquet(str(tmp_path / "output/*/strip_footer"))
    assert output_df.count() == len(expected.sql("SELECT * FROM articles"))


def test_writes_manifest_and_events_for_archive(spark, paths, tmp_path):
    run(spark, "manifest", paths)
    manifest = spark.read.parquet(str(tmp_path / "output/*/manifest"))
    expected_counts = [("empty_file", 0, 0), ("read", 1, 0), ("read", 2, 1)]
    assert rows_of(manifest, "status", "good_records", "bad_records") == expected_counts
    run(spark, "events", paths, "--articles", paths["--archive"], "--format", "csv")
    events = spark.read.parquet(str(tmp_path / "output/*/events"))
    assert rows_of(events, "article_id", "place", "phrase", "is_focus") == [
        ("2023/2023-04-07/national.csv#0", "karachi", "Thursday", True)
    ]
