"""Command-line interface for the corpus jobs: ``python -m storyatlas.llm <command> --help``.

Every job reads a Parquet table and writes either a new Parquet table for downstream jobs or a saved
model, index or layout. Output tables never overwrite an existing directory.
"""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from storyatlas.llm import (
    bpe,
    fingerprints,
    jaccard_join,
    language,
    licenses,
    mixing,
    saved,
    sharding,
    token_counts,
)
from storyatlas.llm.line_dedup import (
    DEFAULT_NUM_BATCHES,
    LineRules,
    dedup_against_index,
)
from storyatlas.llm.line_stream import IncrementalLineDeduplicator, open_index
from storyatlas.llm.main_text import extract_main_text
from storyatlas.llm.periodic_runs import RunRules, find_runs
from storyatlas.llm.permutation_index import PermutationIndex
from storyatlas.llm.prefix_trie import PrefixTrie
from storyatlas.llm.trie_restore import restore_turns
from storyatlas.llm.vocabulary import Vocabulary
from storyatlas.session import build_session
from storyatlas.sources.store import Store


@dataclass(frozen=True)
class Job:
    """The Spark session and parsed options for a command."""

    spark: SparkSession
    options: argparse.Namespace

    @property
    def table(self) -> DataFrame:
        return self.spark.read.parquet(self.options.input)

    @property
    def vocabulary(self) -> Vocabulary:
        return Vocabulary.load(self.options.tokenizer)

    @property
    def join_rules(self) -> jaccard_join.JoinRules:
        return jaccard_join.JoinRules(self.options.words, self.options.threshold)

    @property
    def line_rules(self) -> LineRules:
        return LineRules(self.options.least_characters, self.options.least_documents)

    def store(self, path: str) -> Store:
        return Store(self.spark, path)


def extract_text(job: Job) -> DataFrame:
    """Extract the main text of each page and drop the html column."""
    return extract_main_text(job.table).drop("html")


def fit_languages(job: Job) -> None:
    """Train a language identification model on the text and lang columns, and save it."""
    model = language.fit(job.table, texts_per_language=job.options.texts_per_language)
    saved.save_language_model(job.store(job.options.output), model)


def identify_languages(job: Job) -> DataFrame:
    """Add each document's language, as predicted by a saved model."""
    identify_fn = (
        language.keep_identified if job.options.drop_unknown else language.identify
    )
    return identify_fn(
        job.table, saved.load_language_model(job.store(job.options.model))
    )


def scan_licenses(job: Job) -> DataFrame:
    """Add the licenses declared in each document."""
    return licenses.scan_licenses(job.table)


def fingerprint(job: Job) -> DataFrame:
    """Add a syncmer fingerprint for finding passages shared between documents."""
    return fingerprints.add_fingerprint(job.table)


def group_duplicates(job: Job) -> DataFrame:
    """Assign each document to a group of exact and near-duplicates."""
    return jaccard_join.find_near_duplicate_groups(job.table, job.join_rules)


def drop_duplicates(job: Job) -> DataFrame:
    """Keep one document from each group of exact and near-duplicates."""
    return jaccard_join.drop_near_duplicates(job.table, job.join_rules)


def dedup_lines(job: Job) -> None:
    """Drop lines duplicated across many documents, counting all previous runs that used the same index."""
    index, state = open_index(job.spark, job.options.index)
    deduplicated, index = dedup_against_index(
        index, job.table, job.line_rules, job.options.batches
    )
    # Save the index last so that a failed run can be retried.
    deduplicated.write.parquet(job.options.output)
    saved.save_line_index(state, index)


def stream_lines(job: Job) -> None:
    """Deduplicate lines incrementally as files arrive in the input directory. Rerun to resume."""
    reader = job.spark.readStream.schema(job.table.schema).option(
        "maxBytesPerTrigger", job.options.batch_bytes
    )
    deduplicator = IncrementalLineDeduplicator(
        job.spark, job.options.output, job.line_rules
    )
    deduplicator.follow(reader.parquet(job.options.input), job.options.interval)


def collapse_runs(job: Job) -> DataFrame:
    """List runs of repeated text and collapse each to a single occurrence."""
    with_runs = find_runs(
        job.table, RunRules(job.options.least_words, job.options.least_repeats)
    )
    return with_runs.withColumn(
        "text", expr("IF(size(runs) > 0, collapsed, text)")
    ).drop("collapsed", "n_words")


def share_prefixes(job: Job) -> None:
    """Deduplicate conversation prefixes into a trie, and write its nodes and each conversation's terminal node."""
    trie = PrefixTrie.build(job.table)
    trie.with_texts(job.table).write.parquet(f"{job.options.output}/nodes")
    trie.endings.write.parquet(f"{job.options.output}/endings")


def restore_prefixes(job: Job) -> DataFrame:
    """Write out in full again the conversations that share-prefixes has stored."""
    return restore_turns(
        *(
            job.spark.read.parquet(f"{job.options.input}/{name}")
            for name in ("nodes", "endings")
        )
    )


def mix(job: Job) -> DataFrame:
    """Interleave the sources in their target proportions."""
    weights = job.options.weights
    return mixing.mix(
        job.table,
        dict(weights) if weights else mixing.compute_tempered_weights(job.table),
    )


def reshard(job: Job) -> None:
    """Rebalance a table, or a previous reshard output, into even shards. Files that lose no rows stay in place."""
    layout_store = job.store(f"{job.options.input}/layout")
    output_path = job.options.output
    if layout_store.next_number():
        old_layout = saved.load_layout(layout_store)
    else:
        old_layout = sharding.Layout.of_files(job.spark, job.options.input)
    new_layout = sharding.reshard(
        job.spark, old_layout, job.options.shards, f"{output_path}/files"
    ).layout
    saved.save_layout(job.store(f"{output_path}/layout"), new_layout)


def build_index(job: Job) -> None:
    """Build and save a vector index from the vec_id and embedding columns."""
    saved.save_index(job.store(job.options.output), PermutationIndex.build(job.table))


def search(job: Job) -> DataFrame:
    """Find the nearest neighbours of each input vector in a saved index."""
    return saved.load_index(job.store(job.options.index)).search(
        job.table, job.options.neighbours
    )


def count_tokens(job: Job) -> DataFrame:
    """Add each document's token count."""
    return token_counts.count_tokens(job.table, job.vocabulary)


def encode(job: Job) -> DataFrame:
    """Replace each text with its token ids, and record each row's position to preserve the order."""
    return bpe.encode(mixing.with_positions(job.table), job.vocabulary).drop("text")


def decode(job: Job) -> DataFrame:
    """Replace each list of token ids with its decoded text."""
    return (
        bpe.decode(job.table, job.vocabulary)
        .drop("token_ids", "text")
        .withColumnRenamed("decoded", "text")
    )


def source_weight(argument: str) -> tuple[mixing.Source, float]:
    """Parse ``name=weight``, where the name ``*`` matches all sources not listed explicitly."""
    name, weight = argument.rsplit("=", 1)
    return mixing.OTHER_SOURCES if name == "*" else name, float(weight)


_TOKENIZER_OPTIONS = {
    "--tokenizer": {
        "help": "a byte-level BPE tokenizer.json (default: byte_bpe_50k.json in TOKENIZER_DIR)"
    }
}
_SIMILARITY_OPTIONS = {
    "--words": {
        "type": int,
        "default": jaccard_join.DEFAULT_CONFIG.words,
        "help": "words of a shingle",
    },
    "--threshold": {
        "type": float,
        "default": jaccard_join.DEFAULT_CONFIG.threshold,
        "help": "least Jaccard similarity",
    },
}
_LINE_DEDUP_OPTIONS = {
    "--least-characters": {
        "type": int,
        "default": LineRules.least_characters,
        "help": "shorter lines stay",
    },
    "--least-documents": {
        "type": int,
        "default": LineRules.least_documents,
        "help": "rarer lines stay",
    },
}

# Maps each command to its command-specific options.
COMMANDS: dict[Callable[[Job], DataFrame | None], dict[str, dict]] = {
    extract_text: {},
    fit_languages: {
        "--texts-per-language": {
            "type": int,
            "default": language.TEXTS_PER_LANGUAGE,
            "help": "size of the sample",
        }
    },
    identify_languages: {
        "--model": {"required": True, "help": "output of fit-languages"},
        "--drop-unknown": {
            "action": "store_true",
            "help": "keep only documents in a learnt language, and set lang",
        },
    },
    scan_licenses: {},
    fingerprint: {},
    group_duplicates: _SIMILARITY_OPTIONS,
    drop_duplicates: _SIMILARITY_OPTIONS,
    dedup_lines: {
        "--index": {
            "required": True,
            "help": "folder for the hashes of all lines seen, made by the first run",
        },
        **_LINE_DEDUP_OPTIONS,
        "--batches": {
            "type": int,
            "default": DEFAULT_NUM_BATCHES,
            "help": "in how many steps the table enters the index",
        },
    },
    stream_lines: {
        **_LINE_DEDUP_OPTIONS,
        "--batch-bytes": {
            "type": int,
            "default": 2**40,
            "help": "how many bytes of files make a batch at most",
        },
        "--interval": {
            "help": "keep running, with this pause between batches (default: catch up and stop)"
        },
    },
    collapse_runs: {
        "--least-words": {
            "type": int,
            "default": RunRules.least_words,
            "help": "length of the shortest run",
        },
        "--least-repeats": {
            "type": int,
            "default": RunRules.least_repeats,
            "help": "periods that a run must hold",
        },
    },
    share_prefixes: {},
    restore_prefixes: {},
    mix: {
        "--weights": {
            "type": source_weight,
            "nargs": "+",
            "metavar": "SOURCE=WEIGHT",
            "help": "* stands for all other sources (default: hold back the dominant sources)",
        }
    },
    reshard: {"--shards": {"type": int, "required": True, "help": "number of shards"}},
    build_index: {},
    search: {
        "--index": {"required": True, "help": "output of build-index"},
        "--neighbours": {
            "type": int,
            "default": 10,
            "help": "how many to find for each vector",
        },
    },
    count_tokens: _TOKENIZER_OPTIONS,
    encode: _TOKENIZER_OPTIONS,
    decode: _TOKENIZER_OPTIONS,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="storyatlas.llm", description="Turn a crawl into training data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for handler, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--input", required=True, help="the Parquet table to read"
        )
        subparser.add_argument("--output", required=True, help="folder for the result")
        for flag, settings in options.items():
            subparser.add_argument(flag, **settings)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, creating a Spark session if none is given."""
    options = build_parser().parse_args(argv)
    result = options.run(
        Job(spark or build_session(f"storyatlas {options.command}"), options)
    )
    if result is not None:
        result.write.parquet(options.output)
