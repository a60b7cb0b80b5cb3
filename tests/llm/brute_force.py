"""Brute-force reference implementations to test the operators against."""

import math
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction

import xxhash

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_repeated_runs(
    words: list[str], min_words: int = 24, min_repeats: int = 3
) -> list[tuple[int, int, int]]:
    """Return the start, length and period of every repeated run, using pairwise word comparisons."""
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = bytes(map(str.__eq__, words, words[period:]))
        for match in re.finditer(
            b"\x01{%d,}" % (max(min_words, min_repeats * period) - period), match_mask
        ):
            run_words = words[match.start() : match.end() + period]
            if not any(
                run_words[shorter_period:] == run_words[:-shorter_period]
                for shorter_period in range(1, period)
            ):
                runs.append((match.start(), len(run_words), period))
    return sorted(runs)


def collapse_runs(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )


def build_trie_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends`` per node, sorted."""
    conv_ids_by_node = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_node[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(node[:-1] for node in conv_ids_by_node if node)
    leaf_counts = Counter()
    saved_tokens = Counter()
    for node, conv_ids in conv_ids_by_node.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            saved_tokens[node[:depth]] += (
                (len(conv_ids) - 1) * len(node[-1][1]) if node else 0
            )
    return sorted(
        (
            conv_ids[0],
            len(node),
            conv_ids_by_node[node[:-1]][0] if node else None,
            len(conv_ids),
            child_counts[node],
            leaf_counts[node],
            saved_tokens[node],
            [
                conv_id
                for conv_id in conv_ids
                if len(conversations[conv_id]) == len(node)
            ],
        )
        for node, conv_ids in conv_ids_by_node.items()
    )


def remove_shared_lines(
    rows: list[tuple], min_characters: int = 20, min_documents: int = 3
) -> list[tuple]:
    """Deduplicate lines across ``doc_id, text`` rows and return ``doc_id, text, n_lines, dropped_lines``."""

    def normalize_line(line: str) -> str:
        return line.strip(string.whitespace).translate(_LOWER_CASE)

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    canonical_doc_ids = {
        key: max(doc_ids - {None})
        for key, doc_ids in doc_ids_by_line.items()
        if len(key) >= min_characters and len(doc_ids) >= min_documents
    }
    cleaned_rows = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        drop_mask = [
            canonical_doc_ids.get(normalize_line(line), doc_id) != doc_id
            for line in lines
        ]
        cleaned_text = "\n".join(
            line for line, is_dropped in zip(lines, drop_mask) if not is_dropped
        )
        cleaned_rows.append(
            (
                doc_id,
                cleaned_text,
                len(lines),
                [line_no for line_no, is_dropped in enumerate(drop_mask) if is_dropped],
            )
        )
    return cleaned_rows


def pfair_schedule(
    shares: list[int], block_counts: list[int]
) -> list[tuple[int, int, int, int, int]]:
    """Return ``source, block, release, deadline, slot`` for every block, scanning all sources for each slot."""
    period, next_block, schedule, slot = sum(shares), [0] * len(shares), [], 0
    while len(schedule) < sum(block_counts):
        candidates = [
            (
                math.ceil(Fraction((block + 1) * period, share)),
                source,
                block * period // share,
            )
            for source, (share, block, count) in enumerate(
                zip(shares, next_block, block_counts)
            )
            if block < count
        ]
        slot = max(slot, min(release for _, _, release in candidates))
        deadline, source, release = min(
            candidate for candidate in candidates if candidate[2] <= slot
        )
        schedule.append((source, next_block[source], release, deadline, slot))
        next_block[source] += 1
        slot += 1
    return sorted(schedule)


def closed_syncmers(words: list[str], k: int = 5, s: int = 2) -> list[int]:
    """Return the positions of the k-mers whose first or last s-mer has the minimum hash."""

    def spark_hash(smer: list[str]) -> int:
        value = 42
        for word in smer:
            value = xxhash.xxh64_intdigest(word.encode(), value)
        return value - 2**64 * (value >= 2**63)

    hashes = [spark_hash(words[pos : pos + s]) for pos in range(len(words) - s + 1)]
    return [
        pos
        for pos in range(len(words) - k + 1)
        if min(hashes[pos : pos + k - s + 1]) in (hashes[pos], hashes[pos + k - s])
    ]


def extract_anchors(text: str) -> set[tuple[int, tuple[str, ...]]]:
    """Return the position and words of each anchor. Assumes a script that separates words with spaces."""
    words = re.findall(r"[^\x00-\x20]{1,32}", text)
    anchors = {(pos, tuple(words[pos : pos + 5])) for pos in closed_syncmers(words)}
    return anchors or ({(0, tuple(words))} if words else set())


def anchor_similarity(left: str, right: str) -> float:
    left_kmers, right_kmers = (
        {kmer for _, kmer in extract_anchors(text)} for text in (left, right)
    )
    return (
        len(left_kmers & right_kmers) / len(left_kmers | right_kmers)
        if left_kmers or right_kmers
        else 1
    )
