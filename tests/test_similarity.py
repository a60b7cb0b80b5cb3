import random
from difflib import SequenceMatcher

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storyatlas.functions import similarity
from storyatlas.operators.fuzzy_join import fuzzy_join, build_segment_index
from storyatlas.operators.lookup import Lookup
from tests.support import make_df, rows_of

LETTERS = "abl_é\N{DESERET SMALL LETTER LONG I}"


def reference_ratio(a: str, b: str) -> int:
    matched = sum(
        block.size
        for block in SequenceMatcher(None, a, b, autojunk=False).get_matching_blocks()
    )
    return round(200 * matched / (len(a) + len(b)))


def misspell(word: str, edits: int, rng: random.Random, letters: str = LETTERS) -> str:
    for _ in range(edits):
        pos = rng.randrange(len(word) + 1)
        word = (
            word[:pos] + rng.choice(["", *letters]) + word[pos + rng.randrange(2) :]
            or word
        )
    return word


def test_ratio_is_neither_edit_distance_nor_common_subsequence(spark):
    pairs = make_df(
        spark,
        "a string, b string",
        [("bbbalr", "babblr"), ("islamabd", "islamabad"), ("x", "y")],
    )
    assert rows_of(pairs.selectExpr(similarity.ratio("a", "b") + " AS ratio")) == [
        (0,),
        (67,),
        (94,),
    ]


@settings(max_examples=6, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.text(LETTERS, min_size=1, max_size=12)] * 2),
        min_size=40,
        max_size=60,
    )
)
def test_ratio_matches_difflib_and_prefilters_have_no_false_negatives(spark, pairs):
    mask_filter = similarity.passes_mask_filter(
        similarity.letter_mask("a"), similarity.letter_mask("b"), "length(a || b)", 70
    )
    scored = make_df(spark, "a string, b string", pairs).selectExpr(
        "*",
        similarity.ratio("a", "b"),
        f"{mask_filter} AND {similarity.edits_allow('a', 'b', 70)}",
    )
    for a, b, ratio, passes_prefilters in scored.collect():
        assert ratio == reference_ratio(a, b)
        assert passes_prefilters or ratio < 70


@pytest.mark.parametrize("threshold", [40, 70, 85, 95, 100])
def test_fuzzy_join_matches_brute_force(spark, threshold):
    rng = random.Random(threshold)
    words = sorted(
        {
            "".join(rng.choices(LETTERS, k=length))
            for length in range(1, 45)
            for _ in range(2)
        }
    )
    tokens = sorted(
        {misspell(word, edits, rng) for word in words for edits in (0, 1, 1, 2, 4)}
    )
    index = Lookup(
        build_segment_index(
            make_df(spark, "word string", [(word,) for word in words]), threshold
        ),
        small=True,
    )
    joined = fuzzy_join(
        make_df(spark, "token string", [(token,) for token in tokens]), index, threshold
    )
    scored = [
        (token, word, reference_ratio(token, word))
        for token in tokens
        for word in words
        if token[0] == word[0]
    ]
    assert rows_of(joined, "token", "word", "ratio") == [
        pair for pair in scored if pair[2] >= threshold
    ]
