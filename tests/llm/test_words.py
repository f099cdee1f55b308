import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cropledger.llm.arrays import KeyGroups, HashIndex, slice_by_size
from cropledger.llm.minimize import minimize
from cropledger.llm.words import Words, remove_spans
from tests.llm.corpus import words_of

PIECES = st.sampled_from(
    ["a", "b", "é", "\x00", "🌾", "12345678", " ", " ", "\n", "\x0b"]
)
TEXTS = st.lists(st.none() | st.lists(PIECES, max_size=30).map("".join), max_size=8)


@given(TEXTS, st.integers(1, 3))
@settings(deadline=None)
def test_window_fingerprints_match_iff_words_match(texts, length):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected_words = [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert (
        words.spelled(np.arange(len(words))).cast(pa.string()).to_pylist()
        == expected_words
    )
    starts = np.flatnonzero(words.room() >= length)
    windows = [tuple(expected_words[start : start + length]) for start in starts]
    hashes = words.hash_windows(starts, length)
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


@given(TEXTS, st.randoms())
@settings(deadline=None)
def test_word_mask_converts_to_removable_spans(texts, rng):
    text_array = pa.array(texts, pa.string())
    words = Words(text_array)
    mask = np.array([rng.random() < 0.6 for _ in range(len(words))], bool)
    assert words.within(words.spans(mask)).tolist() == mask.tolist()
    mask_iter = iter(mask)
    for text, remaining_text in zip(
        texts, remove_spans(text_array, words.spans(mask)).to_pylist(), strict=True
    ):
        assert words_of(remaining_text) == [
            word for word in words_of(text) if not next(mask_iter)
        ]
        assert (remaining_text is None) == (text is None)


def test_slice_by_size_includes_oversized_item():
    assert list(slice_by_size(np.array([3, 3, 50, 1, 0]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_key_groups_broadcast_aggregates_to_rows():
    groups = KeyGroups(np.array([7, 1, 7, 3]))
    assert groups.spread(groups.reduce(np.add, np.array([1, 2, 3, 5]))).tolist() == [
        4,
        2,
        4,
        5,
    ]


def test_hash_index_returns_all_matching_entries():
    index = HashIndex(np.array([5, 2**63, 2**63], np.uint64))
    matches = index.find(np.array([2**63, 6, 5], np.uint64))
    assert [positions.tolist() for positions in matches] == [[0, 0, 2], [1, 2, 0]]


def test_minimize_converges_on_ill_conditioned_quadratic():
    scales = np.array([1.0, 1000.0, 0.1])
    solution = minimize(
        lambda x: (scales @ (x - 3) ** 2, 2 * scales * (x - 3)), np.zeros(3), 1e-12
    )
    assert np.allclose(solution, 3, atol=1e-4)
