"""Edge-case rows for the test tables. All rows, including the corrupted ones, are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import TABLES

PLACES = (
    "Dera Ghazi Khan",
    "Dera Ismail Khan",
    "Islamabad",
    "Karachi",
    "KARACHI",
    "Khan Garh",
    "Lahore",
    "New Delhi",
    "North Waziristan",
    "Rawalpindi",
    "Rawalpindi Cantt",
    "Stoke-on-the-Falls",
    None,
)
CSV_HEADER = ",Header,Summary,Detail,Link,Category,CreationDate\n"
NOON = datetime(2024, 2, 1, 12, tzinfo=UTC)

BODIES = (
    None,
    "",
    " \N{NO-BREAK SPACE}\n",
    "the of and",
    "Published in Example, May 5, 2024",
    "KARACHI/LAHORE/ATLANTIS: Rawal\N{SOFT HYPHEN}pndi met Dera Ismael Khan Garh on Sept 3.\r\nPublished in X\r\n \n",
    "Dera town Khan Garh. New Dehli? New road\nPublished in X, May 1\nPublished in Y\nmore on February 30, 2023",
    "Stoke on the Falls said. Said 'said' 12 months ago, 999 years ago, in 2019-20 and in 2019; #1 on 3 May 4 June",
    "\N{CAMERA} Islamabd \N{DESERET CAPITAL LETTER LONG I}today, TOMORROW_ or next MONTH é\N{COMBINING ACUTE ACCENT}x",
    'null \\ "Lahore", \t' + "x" * 5000 + " Karachi",
)
CSV_TEXTS = (
    "",
    "\N{BYTE ORDER MARK}\r\n\n",
    CSV_HEADER,
    "<html>Not found</html>",
    "\N{BYTE ORDER MARK}"
    + CSV_HEADER
    + '0,"Lahore, ""big""",,"Lahore\r\n\r\nyesterday\\",l0, x ,2024-02-30\r\n\n',
    ',Detail,Pic_url,"Header"\n7,Karachi on May 2,p,""\nx,a,b,c\n1234567890,a,b,c\n1,a\n2,a,b,"open\n3,a,b,c\n',
    CSV_HEADER
    + "0,a,b,Karachi,l0,c,2024-01-31\n"
    + CSV_HEADER
    + "0,a,b,Lahore,l0,c,\n1,a,b,Lahore,,c,",
)
MESSAGE_VALUES = (
    None,
    b"",
    b"\xff\xfe",
    b'"cut',
    b'{"a": 1}',
    b"null",
    b'"a" "b"',
    b' "\\ud83d\\udcf7" \n',
)


def _get_edge_case_rows(table_name: str) -> list[dict]:
    if table_name == "articles":
        dates = (None, "2024-01-31", "2024-02-30", " 2024-01-01", "2024-02-29")
        paths = (None, "r/2024/2024-03-31/odd.csv", "r/2024/unsorted/odd.csv")
        return [
            {
                "article_id": n - 5,
                "source_path": paths[n % 3],
                "row_no": n % 2,
                "header": (None, "Karachi on May 11", "", "met")[n % 4],
                "summary": ("null", None, "last year")[n % 3],
                "detail": body,
                "link": (None, "l0", "")[n % 3],
                "category": (None, " A/b ", "", "null")[n % 4],
                "creation_date": dates[(n + n // len(BODIES)) % 5],
                "pic_url": "" if n == 4 else None,
                "scraped_at": NOON if n % 2 else None,
            }
            for n, body in enumerate(BODIES * 2)
        ]
    if table_name == "archive_files":
        return [
            {
                "file_path": f"r/2024/{('2024-02-01', 'new')[n % 2]}/odd {n}.csv",
                "modified_at": NOON,
                "file_text": text,
            }
            for n, text in enumerate(CSV_TEXTS)
        ]
    if table_name == "feed_messages":
        values = [*MESSAGE_VALUES, *(json.dumps(text).encode() for text in CSV_TEXTS)]
        return 2 * [
            {
                "message_id": -1 - n,
                "sent_at": NOON + timedelta(hours=12 * n),
                "msg_value": value,
            }
            for n, value in enumerate(values)
        ]
    if table_name.startswith("gazetteer"):
        names = PLACES if table_name == "gazetteer" else PLACES[:3] + PLACES[5:]
        return [{"locations": name, "district": "D", "province": "P"} for name in names]
    return []


def extend_tables(source_dir: str, target_dir: Path) -> str:
    """Copy each table from `source_dir` to `target_dir`, appending its edge-case rows."""
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        edge_cases = pa.Table.from_pylist(_get_edge_case_rows(name), table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target_dir / f"{name}.parquet"
        )
    return str(target_dir)
