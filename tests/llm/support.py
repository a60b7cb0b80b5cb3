"""Shared helpers for the corpus operator tests. All texts here are synthetic."""

import random
from collections import defaultdict
from collections.abc import Iterable

import pyarrow.parquet as pq
from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession

from tests.support import data_folder, make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "It's we'LL they're 'twas ''s  two  spaces\n\n 12½ 日本語のテキスト 😀\x00\x1c\xa0end ",
    "before<|endoftext|> after <|endoftext|><|endoftext",
    "Many different words in a very long text. " * 20_000,
    "x" * 200_000,
]

_FRAGMENTS = "'s 'll ' re a the é 1 23 <|endoftext|> <| ! ---- aaaa 日本 😀 ½ ՘".split()
_SPACES = [" ", "  ", "\n", "\t", "\x1c", "\xa0", " "]
_PIECES = strategies.sampled_from(_FRAGMENTS + _SPACES) | strategies.text(max_size=3)
tricky_texts = strategies.lists(_PIECES).map("".join)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame with one document per text and ``doc_id`` starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def collect_column(df: DataFrame, name: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [
        row[name]
        for row in df.select("doc_id", name).toArrow().sort_by("doc_id").to_pylist()
    ]


def read_table_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_folder(scale)}/{table}.parquet").to_pylist()


def random_words(
    rng: random.Random, count: int, vocabulary_size: int = 10**6
) -> list[str]:
    return [f"w{rng.randrange(vocabulary_size)}" for _ in range(count)]


def find_common_runs(left: list[str], right: list[str]) -> list[tuple[int, int, int]]:
    """Return the left start, right start and length of every maximal run of shared words, by brute force."""
    right_positions, runs = defaultdict(list), []
    for right_pos, word in enumerate(right):
        right_positions[word].append(right_pos)
    for left_pos, word in enumerate(left):
        for right_pos in right_positions[word]:
            if (
                left_pos == 0
                or right_pos == 0
                or left[left_pos - 1] != right[right_pos - 1]
            ):
                max_length = min(len(left) - left_pos, len(right) - right_pos)
                runs.append(
                    (
                        left_pos,
                        right_pos,
                        next(
                            (
                                n
                                for n in range(max_length)
                                if left[left_pos + n] != right[right_pos + n]
                            ),
                            max_length,
                        ),
                    )
                )
    return runs


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
