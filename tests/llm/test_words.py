"""Word splitting and shingle hashing match their reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.arrays import HashIndex, mix64, portions
from martwright.llm.links import union_sets
from martwright.llm.words import Words
from tests.llm.support import get_shingles, split_words
from tests.support import reference_components

PARTS = st.sampled_from(
    ["a", "B", "é", "É", "9", " ", " ", "_", "\0", "\n", "😀", "long" * 4]
)
TEXTS = st.lists(st.none() | st.lists(PARTS, max_size=25).map("".join), max_size=5)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_match_reference_split_and_hash_by_content(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word.encode() for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert words.spelled(np.arange(len(expected))).to_pylist() == expected
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hash_overlap_matches_shingle_overlap(texts):
    text_indices, hashes = Words(pa.array(texts, pa.string())).shingles_by_text(3)
    hash_sets = [set(hashes[text_indices == i]) for i in range(len(texts))]
    shingle_sets = [get_shingles(text, 3) for text in texts]
    assert [len(a & b) for a in hash_sets for b in hash_sets] == [
        len(a & b) for a in shingle_sets for b in shingle_sets
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1, max_size=40)
)
def test_union_sets_uses_min_node_as_component_root(edges):
    roots = union_sets(np.arange(31), *np.array(edges).T)
    assert all(
        roots[node] == min(component)
        for node, component in reference_components(edges).items()
    )


def test_oversized_element_gets_its_own_chunk():
    chunks = portions(np.array([1, 2, 9, 0, 3, 1]), 3)
    assert [(chunk.start, chunk.stop) for chunk in chunks] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_hash_index_finds_only_indexed_hashes():
    hashes = mix64(np.arange(5000))
    assert HashIndex(hashes[::50]).find(hashes)[0].tolist() == list(range(0, 5000, 50))
    assert not len(HashIndex(hashes[:0]).find(hashes)[0])
