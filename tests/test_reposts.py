import random
from fractions import Fraction
from itertools import combinations

import pytest

from rentlens import schemas
from rentlens.operators.reposts import near_duplicate_pairs
from tests.support import assert_same_rows, create_df


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(9, 10)])
def test_finds_all_near_duplicates_in_large_block_at_any_title_length(spark, threshold):
    rng = random.Random(0)
    vocabulary = [f"w{index}" for index in range(70)]
    titles = []
    for length in range(1, 60):
        base_tokens = rng.sample(vocabulary, length)
        for _ in range(6):
            sampled_tokens = rng.sample(
                base_tokens, length - rng.randint(0, length // 5)
            )
            titles.append(
                {
                    *sampled_tokens,
                    *rng.sample(vocabulary, rng.randint(0, 1 + length // 8)),
                }
            )
    listings = [
        {
            "id": listing_id,
            "title": " ".join(tokens),
            "city": "Lanus",
            "address": "Calle Uno 100",
        }
        for listing_id, tokens in enumerate(titles)
    ]
    similarities = {
        (i, j): Fraction(len(a & b), len(a | b))
        for (i, a), (j, b) in combinations(enumerate(titles), 2)
    }
    expected = [
        (*pair, float(jaccard))
        for pair, jaccard in similarities.items()
        if jaccard >= threshold
    ]
    assert len(expected) > 50
    pairs_df = near_duplicate_pairs(
        create_df(spark, listings, schemas.CLEAN_LISTINGS), threshold
    )
    assert_same_rows(pairs_df, expected)
