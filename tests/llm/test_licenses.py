import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from storyatlas.llm import queries
from storyatlas.llm.license_templates import LicenseTemplate, default_templates
from storyatlas.llm.licenses import (
    ROWS_PER_BAND,
    LicenseScanner,
    LicenseScanConfig,
    scan_licenses,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents,
    random_words,
    read_table_rows,
)
from tests.support import data_folder, rows_of


def shingles(words: list[str]) -> set[tuple]:
    return set(zip(*(words[offset:] for offset in range(5))))


@pytest.mark.parametrize("length", [5, 9, 14, 30, 70, 150])
def test_lsh_retrieval_matches_brute_force(length):
    rng = random.Random(length)
    template, texts = random_words(rng, length), []
    for _ in range(150):
        mutated = list(template)
        for _ in range(rng.randrange(2 + length // 15)):
            pos = rng.randrange(len(mutated))
            mutated[pos : pos + rng.randrange(2)] = random_words(
                rng, rng.randrange(1, 4)
            )
        prefix, suffix = (random_words(rng, rng.randrange(limit)) for limit in (90, 9))
        texts.append(prefix + mutated + suffix)
    scanner = LicenseScanner(
        pa.table({"license": ["made-up"], "text": [" ".join(template)]}),
        LicenseScanConfig(),
    )
    (table,) = scanner.tables
    assert 1 - (1 - table.least_similarity**ROWS_PER_BAND) ** table.bands >= 0.999
    template_shingles = shingles(template)
    window_size = int(1.25 * (length - 4)) + 4
    max_overlaps = [
        max(
            len(shingles(words[pos : pos + window_size]) & template_shingles)
            for pos in range(len(words))
        )
        for words in texts
    ]
    containment_scores = [count / len(template_shingles) for count in max_overlaps]
    actual = scanner.scan(pa.array(map(" ".join, texts))).to_pylist()
    assert [[match["containment"] for match in matches] for matches in actual] == [
        [score] * (score >= 0.8) for score in containment_scores
    ]
    assert 0 < sum(map(len, actual)) < len(texts)


def test_each_default_template_matches_only_its_own_license(spark):
    templates = default_templates()
    docs = make_documents(
        spark,
        [
            f"Opening words.\n# {template.text.upper()} More words."
            for template in templates
        ],
    )
    assert collect_column(scan_licenses(docs), "licenses") == [
        [template.license] for template in templates
    ]


def test_reports_match_offsets_and_ignores_incidental_mentions(spark):
    texts = [
        "One two. All rights reserved. Also “under the MIT License”!",
        "All the rights MIT reserved: a licence",
    ]
    assert collect_column(scan_licenses(make_documents(spark, texts)), "matches") == [
        [
            {
                "license": "LicenseRef-Proprietary",
                "containment": 1,
                "start": 2,
                "end": 5,
            },
            {"license": "MIT", "containment": 1, "start": 6, "end": 10},
        ],
        [],
    ]


def test_spdx_ids_match_exactly_and_license_grant_overrides_all_rights_reserved(spark):
    # Synthetic license headers.
    cases = {
        "// SPDX-License-Identifier: MIT-0": ["MIT-0"],
        "SPDX-License-Identifier: MIT. Well-known.": ["MIT"],
        "SPDX-License-Identifier: MIT-Modern-Variant": [],
        "SPDX-License-Identifier: GPL-3.0-or-later\nSPDX-License-Identifier:ISC": [
            "GPL-3.0-or-later",
            "ISC",
        ],
        "Copyright Example. All rights reserved. Licensed under the Apache License, Version 2.0": [
            "Apache-2.0"
        ],
        "Copyright Example. All rights reserved.": ["LicenseRef-Proprietary"],
    }
    assert collect_column(
        scan_licenses(make_documents(spark, cases)), "licenses"
    ) == list(cases.values())


def test_matches_do_not_cross_document_boundaries():
    scanner = LicenseScanner(
        pa.table({"license": ["made-up"], "text": ["a b c d e f"]}), LicenseScanConfig()
    )
    assert (
        scanner.scan(pa.array(["a b c", "d e f", "", "a b c d e", "f"])).to_pylist()
        == [[]] * 5
    )
    assert scanner.scan(pa.array([""])).to_pylist() == [[]]


def test_handles_edge_cases_duplicate_rows_and_column_collisions(spark):
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-2] + "CC BY-SA 4.0"] * 2
    docs = make_documents(spark, texts).withColumns(
        dict.fromkeys(["matches", "licenses", "license"], lit(1))
    )
    result = scan_licenses(docs)
    assert result.columns == docs.columns
    assert (
        collect_column(result, "licenses")
        == ([[]] * len(EDGE_CASE_TEXTS) + [["CC-BY-SA-4.0"]]) * 2
    )
    assert scan_licenses(make_documents(spark, [])).collect() == []
    for templates in ([], [LicenseTemplate("blank", "...")]):
        assert collect_column(
            scan_licenses(make_documents(spark, ["words"]), templates), "matches"
        ) == [[]]


def test_query_detects_license_notices_in_documents(spark):
    notices = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "LicenseRef-Proprietary": "All rights reserved",
        "MIT": "under the MIT License",
    }
    expected = [
        (
            row["doc_id"],
            [
                license_id
                for license_id, notice in notices.items()
                if re.search(rf"(?i)\b{notice}\b", row["text"])
            ],
        )
        for row in read_table_rows("documents")
    ]
    assert any(license_ids for _, license_ids in expected)
    assert rows_of(
        queries.document_licenses(spark, data_folder("sf0.01")), "doc_id", "licenses"
    ) == sorted(expected)
