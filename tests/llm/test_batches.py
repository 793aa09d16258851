"""Tests for batch word hashing and packing numeric values for a shuffle."""

from random import Random

import numpy as np

from eventlake.llm.batches import (
    hashed_words,
    pack_groups,
    repeat_per_element,
    flatten_list_column,
)


def test_hashes_match_iff_lowercased_words_match():
    rng = Random(1)
    fragments = [
        b"a",
        b"A",
        b"\x00",
        b"\xff",
        b"abcdefgh",
        b"x" * 15,
        b" ",
        b"\t",
        b"\r",
        b"\x1c",
    ]
    texts = [
        b"".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(20_000)
    ]
    hashes, counts = hashed_words(texts)
    words = [word for text in texts for word in text.lower().split()]
    assert counts.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(words, hashes.tolist(), strict=True)))
        == len(set(words))
        == len(set(hashes))
    )


def test_pack_groups_round_trip():
    for groups in ([], [4], [0, 0, 3, 0, 0, 0]):
        packed = pack_groups(
            "group", np.array(groups, np.int64), numbers=np.arange(len(groups))
        )
        assert flatten_list_column(packed, "numbers").tolist() == list(
            range(len(groups))
        )
        assert repeat_per_element(packed, "group", along="numbers").tolist() == groups
