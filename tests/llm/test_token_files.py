"""Token ids round-trip through Huffman coding and match the reference tokenizer."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from martwright.llm import tokens
from martwright.llm.huffman import HuffmanCode, compute_code_lengths
from martwright.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from martwright.llm.tokens import Encoder
from tests.llm.support import make_df, nulls_last, random_text, with_conflicting_columns
from tests.support import collect_rows

EDGE_CASE_FRAGMENTS = [
    *"aZ.,!' \n\t\0\x1c7é😀İΣ漢ß",
    "\u0301",
    "\xa0",
    "\u2028",
    "'s",
    "<|endoftext|>",
    "the",
    "7" * 11,
    "\r\n",
]


@settings(deadline=None, database=None, max_examples=40)
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_max_length(counts, max_length):
    feasible_lengths = (
        candidate
        for candidate in product(range(1, max_length + 1), repeat=len(counts))
        if sum(2.0**-n for n in candidate) <= 1
    )
    lengths = compute_code_lengths(np.array(counts), max_length)
    assert lengths.max() <= max_length and (2.0**-lengths).sum() == 1
    assert lengths @ counts == min(
        np.dot(candidate, counts) for candidate in feasible_lengths
    )


def test_codes_are_canonical():
    code = HuffmanCode(np.array([7, 3, 5, 9]), np.array([3, 3, 1, 2]))
    payload, checkpoints = code.encode(np.array([5, 9, 3, 7]), 2)
    assert payload == bytes([0b0_10_110_11, 0b1_0000000]) and checkpoints.tolist() == [
        0,
        3,
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 39), min_size=1, max_size=300),
    st.integers(1, 40),
    st.sampled_from([6, 11, 18]),
)
def test_decodes_from_any_checkpoint(symbols, interval, max_length):
    alphabet = np.unique(symbols)
    code = HuffmanCode(alphabet, compute_code_lengths(2**alphabet, max_length))
    payload, checkpoints = code.encode(np.array(symbols), interval)
    for start in (0, len(checkpoints) - 1):
        suffix = symbols[start * interval :]
        assert (
            code.decode(payload, checkpoints[start:], interval)[: len(suffix)].tolist()
            == suffix
        )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(tokenizer_dir, name, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_SLOTS", 50)
    path = f"{tokenizer_dir}/{name}"
    encoder = Encoder(path)
    reference = Tokenizer.from_file(path)

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        packed = encoder.encode(
            pa.array([text.encode() for text in texts], pa.large_binary())
        )
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            np.frombuffer(ids, encoder.id_type).tolist() for ids in packed
        ] == expected

    assert_matches_reference()


def test_corpus_round_trips_in_id_order(
    spark, many_partitions, encoder, tokenizer, tmp_path
):
    rows = [(100 - 3 * i, random_text(i, 5 * i)) for i in range(60)]
    rows += [
        (0, None),
        (None, "no id"),
        (2, "Twice."),
        (2, "Twice."),
        (3, random_text(0, 20_000)),
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows), "ids", "part", "start")
    write_token_files(
        docs_df, str(tmp_path), encoder, end_id=1, block_tokens=2000, interval=50
    )

    all_ids, expected = [], []
    for doc_id, text in sorted(rows, key=lambda row: nulls_last(row[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append(
            (doc_id, len(all_ids), len(ids), np.array(ids, "<u4").tobytes())
        )
        all_ids += ids
    assert (
        collect_rows(read_token_files(spark, str(tmp_path)).orderBy("start"))
        == expected
    )
    chunks = sorted(read_token_range(spark, str(tmp_path), 1234, 7777).collect())
    assert (
        b"".join(chunk.ids for chunk in chunks)
        == np.array(all_ids[1234:7777], "<u4").tobytes()
    )

    blocks_df = spark.read.parquet(f"{tmp_path}/blocks")
    payload_bytes, num_parts = blocks_df.selectExpr(
        "sum(length(payload))", "count(DISTINCT part)"
    ).first()
    assert payload_bytes < 1.2 * len(all_ids) and num_parts > 1
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs_df.limit(1), str(tmp_path), encoder, end_id=1)


@pytest.mark.parametrize("rows", [[], [(4, "")]])
def test_empty_or_single_token_corpus_round_trips(spark, encoder, tmp_path, rows):
    write_token_files(make_df(spark, rows), str(tmp_path), encoder, end_id=1)
    actual = collect_rows(read_token_files(spark, str(tmp_path)))
    assert actual == [(4, 0, 1, b"\1\0\0\0")] * len(rows)
