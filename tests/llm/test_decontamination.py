"""Compare the prefix-filtered join with a brute-force check of every window at every position."""

import pytest

from martwright.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    replace_random_words,
    make_df,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_ITEMS = [
    (2, random_text(2, 30)),
    (10, random_text(2, 12)),
    (3, random_text(3, 10)),
    (4, "Rare Pair"),
    (5, "lonely"),
    (6, None),
    (7, "?!"),
    (None, random_text(8, 11)),
    (9, "ha " * 12),
    (3, random_text(3, 10)),
    (11, random_text(11, 7)),
]

parametrize_join_strategy = pytest.mark.parametrize(
    "limit", [1 << 20, 0], ids=["broadcast", "shuffled"]
)


def make_documents():
    item_text = random_text(2, 30)
    texts = [
        None,
        "",
        item_text,
        item_text.replace(" ", ",\n"),
        " ".join(item_text.split()[:9]),
        " ".join(item_text.split()[9:18]),
    ]
    texts += [
        "a RARE pair, lonely",
        "rare",
        "pair",
        "ha " * 25,
        random_text(8, 11),
        random_text(11, 6),
        random_text(11, 8),
    ]
    texts += [
        f"{random_text(20 + i, i)} {replace_random_words(item_text, i, i % 5)} {random_text(3, 10)}"
        for i in range(15)
    ]
    return [
        *enumerate(texts),
        (2, item_text),
        (None, item_text),
        (99, f"{random_text(1, 5000)} {item_text}"),
    ]


def brute_force(doc_id, text, containment):
    words = split_words(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, split_words(text)) for item_id, text in BENCHMARK_ITEMS
    ):
        window_size, shingle_size = min(len(item_words), 10), min(len(item_words), 3)
        offsets = range(window_size - shingle_size + 1)
        for window in (
            item_words[i : i + window_size]
            for i in range(len(item_words) - window_size + 1)
            if item_words
        ):
            for start in range(len(words) - window_size + 1):
                match_count = sum(
                    words[start + i : start + i + shingle_size]
                    == window[i : i + shingle_size]
                    for i in offsets
                )
                if match_count >= containment * len(offsets):
                    hit_positions.update(range(start, start + window_size))
                    matched_item_ids.add(item_id)
    return (
        doc_id,
        len(words),
        sorted(hit_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


@parametrize_join_strategy
@pytest.mark.parametrize("containment", [1.0, 0.5])
def test_hits_match_brute_force(spark, containment, limit):
    docs_df = with_conflicting_columns(
        make_df(spark, make_documents()), "hits", "digest", "n_words"
    )
    contamination_df = find_contamination(
        docs_df,
        make_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
        containment=containment,
        broadcast_bytes=limit,
    )
    assert_same_rows(
        collect_rows(contamination_df.drop("digest")),
        [brute_force(*row, containment) for row in make_documents()],
    )


def test_only_contaminated_rows_are_dropped(spark):
    docs_df = with_conflicting_columns(
        make_df(spark, [(1, "lonely"), (1, "clean"), (None, None), (None, None)]),
        "digest",
    )
    clean_df = drop_contaminated(
        docs_df,
        find_contamination(docs_df, make_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)),
    )
    assert_same_rows(
        collect_rows(clean_df),
        [(1, "clean", "extra"), (None, None, "extra"), (None, None, "extra")],
    )


@pytest.mark.parametrize("items", [[], [(1, "?!")]])
def test_benchmark_without_words_produces_no_hits(spark, items):
    docs_df = make_df(spark, [(1, "two words")])
    benchmark_df = make_df(spark, items, BENCHMARK_SCHEMA)
    contamination_df = find_contamination(docs_df, benchmark_df, broadcast_bytes=0)
    assert collect_rows(contamination_df.drop("digest")) == [(1, 2, [], [])]


@parametrize_join_strategy
def test_empty_corpus(spark, limit):
    benchmark_df = make_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    assert find_contamination(
        make_df(spark, []), benchmark_df, broadcast_bytes=limit
    ).isEmpty()
