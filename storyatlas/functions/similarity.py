"""Ratcliff/Obershelp word similarity, plus cheap prefilters that prune candidates without false negatives.

The ratio is ``200 * M / (len(a) + len(b))``, rounded half to even. ``M`` is the number of matching characters:
those in the longest common substring, plus those matched recursively to its left and right.

These expressions are used inside nested lambdas, so they take and return Spark SQL strings.
"""

from string import ascii_lowercase


def _longest_common_substring(a: str, b: str, finish: str) -> str:
    """Apply the SQL lambda ``finish`` to the longest common substring, breaking ties by earliest position in ``a``.

    The longest common substring ending at a position is at most one character longer than the one
    ending at the previous position, so a single check per position is enough.
    """
    candidate = f"substring({a}, stop - length(best), length(best) + 1)"
    return f"""aggregate(sequence(1, length({a})), '',
        (best, stop) -> IF(contains({b}, {candidate}), {candidate}, best), {finish})"""


def count_matching_characters(a: str, b: str) -> str:
    """Compute ``M`` using a queue of unmatched substring pairs. Each step consumes at least one character of ``a``."""
    segment_a = "work.open[0].a"
    segment_b = "work.open[0].b"
    remaining_pairs = f"""filter(
        array(named_struct('a', substring_index({segment_a}, block, 1), 'b', substring_index({segment_b}, block, 1)),
              named_struct('a', substring({segment_a}, instr({segment_a}, block) + length(block)),
                           'b', substring({segment_b}, instr({segment_b}, block) + length(block)))),
        side -> block != '' AND side.a != '' AND side.b != '')"""
    next_state = f"""block -> named_struct(
        'matched', work.matched + length(block),
        'open', concat(slice(work.open, 2, size(work.open)), {remaining_pairs}))"""
    return f"""aggregate(sequence(1, length({a})),
        named_struct('matched', 0, 'open', array(named_struct('a', {a}, 'b', {b}))),
        (work, step) -> IF(size(work.open) = 0, work, {_longest_common_substring(segment_a, segment_b, next_state)}),
        work -> work.matched)"""


def ratio(a: str, b: str) -> str:
    """Compute the similarity score from 0 to 100. It is asymmetric: ties are broken by the earliest match in ``a``."""
    return f"IF({a} = {b}, 100, int(rint(200D * {count_matching_characters(a, b)} / (length({a}) + length({b})))))"


def max_unmatched_characters(total_length: str, threshold: int) -> str:
    """Compute the maximum number of unmatched characters the threshold allows for two words of this total length."""
    return f"int(({total_length}) * {201 - 2 * threshold}L DIV 200)"


def max_candidate_length(length: str, threshold: int) -> str:
    """Compute the maximum candidate length that can meet the threshold against a word of the given length."""
    return f"int(({length}) * {401 - 2 * threshold}L DIV {2 * threshold - 1})"


def min_candidate_length(length: str, threshold: int) -> str:
    """Compute the minimum candidate length that can meet the threshold against a word of the given length."""
    return f"int(ceil(({length}) * {2 * threshold - 1}L / {401 - 2 * threshold}))"


def edits_allow(a: str, b: str, threshold: int) -> str:
    """Check whether two words can meet the threshold, using edit distance as a lower bound on unmatched characters."""
    return f"({a} = {b} OR levenshtein({a}, {b}, {max_unmatched_characters(f'length({a}) + length({b})', threshold)}) >= 0)"


def letter_mask(word: str) -> str:
    """Build a 64-bit mask recording which of 32 character classes occur in a word at least once, and at least twice."""
    bit = "shiftleft(1L, ascii(letter) & 31)"
    return f"aggregate(split({word}, ''), 0L, (seen, letter) -> seen | {bit} | shiftleft(seen & {bit}, 32))"


def alphabet_mask(word: str) -> str:
    """Build a coarser bitmask of the letters a to z in a word. It uses no lambda, so it stays eligible for codegen."""
    bits = (
        f"shiftleft(int(contains({word}, '{letter}')), {bit})"
        for bit, letter in enumerate(ascii_lowercase)
    )
    return " | ".join(bits)


def word_signature_columns(
    words: str, count: str, columns: int, prefix: str = ""
) -> list[str]:
    """Build ``width_i`` and ``mask_i`` columns from an array of words. Masks after the first ``count`` words are null."""
    return [
        column_sql
        for i in range(columns)
        for column_sql in (
            f"length(get({words}, {i})) AS {prefix}width_{i}",
            f"IF({i} < {count}, {letter_mask(f'get({words}, {i})')}, NULL) AS {prefix}mask_{i}",
        )
    ]


def passes_mask_filter(
    mask_a: str, mask_b: str, total_length: str, threshold: int
) -> str:
    """Check whether two words can meet the threshold, given that each differing mask bit implies an unmatched character."""
    return f"bit_count({mask_a} ^ {mask_b}) <= {max_unmatched_characters(total_length, threshold)}"
