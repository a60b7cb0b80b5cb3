from datetime import date

import pytest
from storyatlas.plans import updates
from storyatlas.queries.inputs import Inputs
from storyatlas.sources import tables
from storyatlas.sources.archive import ListedArchive
from storyatlas.sources.store import Store
from tests.odd_rows import CSV_HEADER
from tests.support import make_df, rows_of, write_files


@pytest.fixture(scope="module")
def inputs(spark, folder):
    return Inputs(spark, folder)


def raise_os_error(*_):
    raise OSError("power cut")


def test_incremental_run_splits_large_new_file_and_skips_processed_file(
    reach, gazetteer, tmp_path
):
    spark, base_uri = reach
    store = Store(spark, str(tmp_path / "out"))
    day_1 = date(2024, 1, 1)
    day_2 = date(2024, 1, 2)
    records = "".join(
        f'{n},h,s,"{"Lahore" if n % 2 else "Nowhere"}\ntoday",l,c,\n'
        for n in range(200)
    )
    write_files(
        tmp_path / "tree",
        {
            f"{day_1}/a.csv": CSV_HEADER + records,
            f"{day_2}/a.csv": CSV_HEADER + records,
        },
    )
    processed_entry = (f"{day_1}/a.csv", 200, 100, day_1, day_1)
    ledger = make_df(
        spark, store.read(updates.LEDGER).schema.toDDL(), [processed_entry]
    )
    store.append(
        {updates.ENRICHED: store.read(updates.ENRICHED), updates.LEDGER: ledger}
    )
    archive = ListedArchive.at(spark, f"{base_uri}/tree", part_bytes=500)
    (tmp_path / "tree" / processed_entry[0]).unlink()
    ledger = updates.enrich_new_files(archive, gazetteer, store)
    assert rows_of(ledger) == [
        processed_entry,
        (f"{day_2}/a.csv", 200, 100, day_2, day_2),
    ]
    assert rows_of(store.read(updates.ENRICHED), "record_no") == [
        (n,) for n in range(1, 200, 2)
    ]
