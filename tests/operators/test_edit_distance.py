import random

import pytest

from stagelift.operators.edit_distance import (
    MAX_SHORT_TEXT_LENGTH,
    generate_candidate_pairs,
    edit_distance_join,
)
from tests.support.brute_force import edit_distance
from tests.support.compare import assert_same_rows
from tests.support.rows import frame


@pytest.mark.parametrize("max_distance", [1, 2])
def test_join_matches_brute_force_for_short_and_long_texts(spark, max_distance):
    rng = random.Random(max_distance)

    def apply_random_edits(text):
        for _ in range(rng.randint(0, 3)):
            index = rng.randint(0, len(text))
            text = (
                text[:index]
                + rng.choice(["", "a", "😀"])
                + text[index + rng.randint(0, 1) :]
            )
        return text

    lengths = [
        0,
        1,
        2,
        3,
        8,
        *range(MAX_SHORT_TEXT_LENGTH - 2, MAX_SHORT_TEXT_LENGTH + 4),
        150,
    ]
    right = {"".join(rng.choices("abé😀", k=length)) for length in lengths}
    left = {apply_random_edits(text) for text in sorted(right) for _ in range(25)}
    candidates = [
        (a, b) for a in left for b in right if abs(len(a) - len(b)) <= max_distance
    ]
    pairs = [(a, b, edit_distance(a, b)) for a, b in candidates]

    actual = edit_distance_join(
        frame(spark, zip(left), "a string"),
        frame(spark, zip(right), "b string"),
        max_distance,
    )
    assert_same_rows(actual, [pair for pair in pairs if pair[2] <= max_distance])


def test_common_prefix_does_not_inflate_candidate_pairs(spark):
    rng = random.Random(0)
    prefix = "board of supervisors of the county of "
    names = [
        prefix + "".join(rng.choices("abcdefghijklmnop", k=30)) for _ in range(2_000)
    ]
    misspelled_df = frame(
        spark, [(name[:50] + name[51:],) for name in names], "a string"
    )
    reference_df = frame(spark, zip(names), "b string")
    assert generate_candidate_pairs(misspelled_df, reference_df, 2).count() < 4 * len(
        names
    )
    assert edit_distance_join(misspelled_df, reference_df, 2).count() == len(names)
