"""Compare substring deduplication and maximal repeat detection with brute-force references."""

import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.arrays import sizes_to_offsets
from martwright.llm.repeats import remove_repeats, find_repeat_groups
from martwright.llm.suffix_arrays import split_into_segments, find_maximal_repeats
from tests.llm.support import (
    replace_random_words,
    make_df,
    nulls_last,
    random_text,
    with_conflicting_columns,
)

PARTS = st.sampled_from([b"a", b"b", b"\0", b"aaaa", b"abab", b"abcdefgh"])
STRINGS = st.lists(st.lists(PARTS, max_size=10).map(b"".join), max_size=4)


def to_buffer_and_offsets(strings):
    lengths = np.array([len(text) for text in strings], int)
    return np.frombuffer(b"".join(strings), np.uint8), sizes_to_offsets(lengths)


def brute_force(rows, window_size=100):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: nulls_last(row[0])):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            if data[i : i + window_size] in seen:
                removed_mask[i : i + window_size] = b"\1" * window_size
            seen.add(data[i : i + window_size])
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results[doc_id] = retained_bytes, [
            match.span() for match in re.finditer(b"\1+", removed_mask)
        ]
    return results


def corpus():
    passage = random_text(1, 40)
    base_text = random_text(2, 300)
    texts = [
        None,
        "",
        "short",
        "short",
        base_text,
        base_text,
        "ab" * 400,
        "é" * 51,
        "x" * 100,
        "x" * 100,
        "\0" * 150,
    ]
    texts += [
        f"{random_text(10 + i, i)} {passage} {random_text(50 + i, 20 - i)}"
        for i in range(20)
    ]
    texts += [replace_random_words(base_text, i, 1 + i) for i in range(12)]
    texts += [
        base_text.encode()[:size].decode(errors="ignore") for size in (99, 100, 101)
    ]
    texts += [
        passage[:60],
        passage[60:120],
        f"{random_text(3, 7000)} / {random_text(3, 8000)}",
    ]
    return [
        (None, passage),
        *enumerate(texts),
        (4, base_text),
        *[(99, random_text(99, 50))] * 2,
    ]


@settings(deadline=None, database=None)
@given(STRINGS)
def test_maximal_repeats_match_brute_force(strings):
    data, offsets = to_buffer_and_offsets(strings)
    occurrences_by_substring = defaultdict(list)
    for text_index, text in enumerate(strings):
        for start in range(len(text)):
            for end in range(start + 8, len(text) + 1):
                # Use the string's index as a unique sentinel at its boundaries.
                left_context = text[:start][-1:] or text_index
                right_context = text[end:][:1] or text_index
                occurrences_by_substring[text[start:end]].append(
                    (offsets[text_index] + start, left_context, right_context)
                )
    expected = [
        (substring, [position for position, _, _ in occurrences])
        for substring, occurrences in occurrences_by_substring.items()
        if all(
            len({occurrence[side] for occurrence in occurrences}) > 1 for side in (1, 2)
        )
    ]
    actual = [
        (
            data[start : start + length].tobytes(),
            sorted(groups.place[groups.group == group_id]),
        )
        for groups in find_maximal_repeats(data, offsets, 8)
        for group_id, (length, start) in enumerate(zip(groups.length, groups.earliest))
    ]
    assert sorted(actual) == sorted(expected)


@settings(deadline=None, database=None)
@given(STRINGS)
def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor(strings):
    windows, anchor_by_window = [], {}
    for text_index, start, length, anchor in zip(
        *split_into_segments(*to_buffer_and_offsets(strings), 12)
    ):
        for i in range(start, start + length - 11):
            windows.append((text_index, i))
            assert (
                anchor_by_window.setdefault(strings[text_index][i : i + 12], anchor)
                == anchor
            )
    assert windows == [
        (text_index, i)
        for text_index, text in enumerate(strings)
        for i in range(len(text) - 11)
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(STRINGS)
def test_anchor_with_one_distinct_segment_has_no_repeated_windows_within_it(strings):
    segments_by_anchor = defaultdict(set)
    for text_index, start, length, anchor in zip(
        *split_into_segments(*to_buffer_and_offsets(strings), 12)
    ):
        segments_by_anchor[anchor].add(strings[text_index][start : start + length])
    for (segment,) in (
        segments for segments in segments_by_anchor.values() if len(segments) == 1
    ):
        assert (
            len({segment[i : i + 12] for i in range(len(segment) - 11)})
            == len(segment) - 11
        )


@pytest.mark.parametrize("anchor_rows", [10_000, 3])
def test_removal_matches_brute_force(spark, anchor_rows):
    rows = corpus()
    docs_df = with_conflicting_columns(
        make_df(spark, rows), "document", "spans", "kept", "start"
    )
    result = remove_repeats(docs_df, anchor_rows=anchor_rows).collect()
    expected = brute_force(rows)
    assert len(result) == len(rows) and {row.document for row in result} == {"extra"}
    for row in result:
        assert (row.kept, list(map(tuple, row.removed))) == expected[
            row.doc_id
        ], row.doc_id


@pytest.mark.parametrize("anchor_rows", [10_000, 3])
def test_group_members_are_identical_and_later_occurrences_match_removed_spans(
    spark, anchor_rows
):
    rows = corpus()
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    groups = defaultdict(list)
    occurrences_df = find_repeat_groups(make_df(spark, rows), anchor_rows=anchor_rows)
    for repeat_id, length, doc_id, start in occurrences_df.collect():
        groups[repeat_id].append((nulls_last(doc_id), start, start + length, doc_id))
    removed_positions = defaultdict(set)
    for members in groups.values():
        assert len(set(members)) == len(members) > 1
        assert len({texts[doc_id][start:end] for _, start, end, doc_id in members}) == 1
        for _, start, end, doc_id in sorted(members)[1:]:
            removed_positions[doc_id].update(range(start, end))
    assert max(map(len, groups.values())) > 20
    for doc_id, (_, spans) in brute_force(rows).items():
        assert removed_positions[doc_id] == {i for span in spans for i in range(*span)}


def test_all_occurrences_of_long_passage_form_one_group(spark):
    passage = random_text(1, 500)
    rows = [(i, f"{'<{['[i] * (i + 1)}{passage}{'>}]'[i]}") for i in range(3)]
    occurrences = find_repeat_groups(make_df(spark, rows)).collect()
    assert sorted(row[1:] for row in occurrences) == [
        (len(passage.encode()), i, i + 1) for i in range(3)
    ]
    assert len({row.repeat_id for row in occurrences}) == 1


def test_empty_table(spark):
    assert remove_repeats(make_df(spark, [])).isEmpty()
