import random
from collections import defaultdict

import pytest

from storyatlas.llm import saved
from storyatlas.llm.line_dedup import LineRules
from storyatlas.llm.line_stream import IncrementalLineDeduplicator, open_index
from tests.support import make_df, rows_of

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
# Synthetic boilerplate notice.
NOTICE = "All rights are reserved"


def deduplicate_sequentially(batches: list[list[tuple]]) -> list[tuple]:
    """Return deduplicated ``(doc_id, text)`` rows by brute force, assuming lines are already normalized."""
    doc_ids_by_line = defaultdict(set)
    canonical_doc_ids = {}
    deduplicated_rows = []
    for batch in batches:
        docs = [
            (doc_id, (text or "").split("\n"))
            for doc_id, text in sorted(batch, reverse=True)
        ]
        for doc_id, lines in docs:
            for line in filter(None, lines):
                doc_ids_by_line[line].add(doc_id)
                canonical_doc_ids.setdefault(line, doc_id)
        for doc_id, lines in docs:
            retained_lines = [
                line
                for line in lines
                if len(doc_ids_by_line[line]) < 3 or canonical_doc_ids[line] == doc_id
            ]
            deduplicated_rows.append((doc_id, "\n".join(retained_lines)))
    return sorted(deduplicated_rows)


def test_incremental_dedup_matches_brute_force_as_index_grows(spark, tmp_path):
    rng = random.Random(1)
    session = spark.newSession()

    def make_text() -> str | None:
        line_ids = [int(rng.paretovariate(0.3)) for _ in range(rng.randrange(6))]
        return (
            "\n".join(f"this is the line numbered {line_id}" for line_id in line_ids)
            or None
        )

    rows = [(doc_id, make_text()) for doc_id in rng.sample(range(1_000), 400)]
    batches = [rows[:100], rows[100:200], [], rows[200:]]
    deduplicator = IncrementalLineDeduplicator(session, str(tmp_path))
    bucket_counts = []
    for batch_id, (batch, num_partitions) in enumerate(zip(batches, [2, 3, 4, 2])):
        session.conf.set("spark.sql.shuffle.partitions", str(num_partitions))
        deduplicator.take(make_df(session, DOCUMENTS_SCHEMA, batch), batch_id)
        bucket_counts.append(open_index(session, str(tmp_path))[0].buckets)
    assert bucket_counts == [2, 2, 4, 4]
    assert rows_of(
        deduplicator.cleaned(), "doc_id", "text"
    ) == deduplicate_sequentially(batches)


def test_batch_is_applied_exactly_once_after_crash_and_replay(
    spark, tmp_path, monkeypatch
):
    deduplicator = IncrementalLineDeduplicator(
        spark, str(tmp_path), LineRules(least_documents=2)
    )
    docs = make_df(spark, DOCUMENTS_SCHEMA, [(1, NOTICE), (2, NOTICE)])
    with pytest.raises(FileNotFoundError):
        deduplicator.cleaned()

    def raise_disk_full(*_: object) -> None:
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(saved, "save_line_index", raise_disk_full)
        deduplicator.take(docs, 0)
    deduplicator.take(docs, 0)
    deduplicator.take(docs, 0)
    index, _ = open_index(spark, str(tmp_path))
    assert rows_of(deduplicator.cleaned(), "doc_id", "text") == [(1, ""), (2, NOTICE)]
    assert rows_of(index.repeat_counts(*index.tallies), "repeats") == [(1,)]
    with pytest.raises(ValueError, match="Delivery 1"):
        deduplicator.take(docs, 2)
