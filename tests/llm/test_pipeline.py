"""Run the pipeline stages in order and check the output of each."""

import pytest

import corpus_pipeline
from martwright.llm.frames import materialize
from tests.llm.support import (
    replace_random_words,
    make_df,
    random_text,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, corpus_dir, texts, labels, benchmark_items):
    rows = [
        (doc_id, text, None, f"source {i % 7}", text and len(text) or 0)
        for i, (doc_id, text) in enumerate(texts)
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, DOCUMENT_SCHEMA), "score", "digest", "secrets", "cluster"
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    make_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    make_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    clean_rows = [(i, random_text(i, 150)) for i in range(120)]
    # The low-quality text and the password are synthetic test data.
    low_quality_rows = [
        (i, random_text(i, 150).replace(" ", "### ")) for i in range(200, 240)
    ]
    edge_case_rows = [
        (300, clean_rows[0][1]),
        (301, replace_random_words(clean_rows[1][1], 0, 1)),
        clean_rows[2],
        (None, random_text(302, 150)),
        (303, f"{random_text(303, 150)} {random_text(999, 12)}"),
        (304, f"{random_text(304, 150)} password=hunter2hunter2"),
        (305, random_text(305, 30_000)),
    ]
    labels = [(i, 1) for i in range(100)] + [(i, 0) for i in range(200, 230)]
    corpus_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        clean_rows + low_quality_rows + edge_case_rows,
        labels,
        [(1, random_text(999, 20))],
    )
    results = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], corpus_dir), name))
    return results


def test_each_filter_drops_only_expected_rows(outputs):
    dropped_ids = [
        sorted(
            row.doc_id
            for row in input_df.select("doc_id")
            .exceptAll(output_df.select("doc_id"))
            .collect()
        )
        for input_df, output_df in zip(outputs, outputs[1:-1])
    ]
    assert dropped_ids == [list(range(200, 240)), [2, 300, 301], [303], []]
    assert all(output_df.dtypes == outputs[0].dtypes for output_df in outputs[:-1])


def test_redacts_secrets_and_packs_all_remaining_documents(outputs):
    [redacted_row] = outputs[4].exceptAll(outputs[3]).collect()
    assert (
        redacted_row.text == f"{random_text(304, 150)} [REDACTED]"
        and redacted_row.n_chars == len(redacted_row.text)
    )
    assert {row.doc_id for row in outputs[5].collect()} == {
        row.doc_id for row in outputs[4].collect()
    }


@pytest.mark.parametrize(
    ("texts", "packed"), [([], []), ([(1, None), (2, ""), (None, None)], [(1, 1)])]
)
def test_handles_empty_corpus_and_empty_documents(spark, tmp_path, texts, packed):
    result_df = corpus_pipeline.run_pipeline(
        spark, write_corpus(spark, tmp_path, texts, [], [])
    )
    assert [(row.doc_id, row.n_tokens) for row in result_df.collect()] == packed
