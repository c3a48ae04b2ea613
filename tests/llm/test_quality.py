"""Evaluate the compression-based quality classifier on held-out texts."""

import pytest

from martwright.llm.quality import fit_quality_model
from martwright.llm.queries import quality_scores, read_table
from tests.llm.support import make_df, random_text, with_conflicting_columns
from tests.support import collect_rows

LABEL_SCHEMA = "doc_id long, quality int"


def low_quality_text(seed, num_words):
    """Generate synthetic low-quality text with symbol noise or a repeated word."""
    words = random_text(seed, num_words).split()
    return ["$$$ ".join(words), "!! ".join(words).upper(), f"{words[0]} " * num_words][
        seed % 3
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (i, random_text(i, 150) if i % 4 else low_quality_text(i, 150))
        for i in range(400)
    ]
    labels = [(i, int(i % 4 > 0)) for i in range(400)]
    edge_case_labels = [(1, 0), (2, 1), (3, None), (5, 7), (None, 0), (999, 0)]
    docs_df = make_df(spark, [*texts, texts[0], (None, "no id"), (999, None)])
    return fit_quality_model(
        with_conflicting_columns(docs_df, "good", "key"),
        make_df(spark, labels + edge_case_labels, LABEL_SCHEMA),
    )


def test_classifies_unseen_texts_of_varying_length(spark, model):
    word_counts_by_seed = {1000: 60, 1001: 150, 1002: 150, 1003: 2000, 1004: 60_000}
    rows = [(1, random_text(*args)) for args in word_counts_by_seed.items()]
    rows += [(0, low_quality_text(*args)) for args in word_counts_by_seed.items()]
    assert all(
        row.predicted == row.doc_id
        for row in model.score(make_df(spark, rows)).collect()
    )


def test_prediction_uses_full_text(model):
    assert (
        model.predict([(random_text(7, 300) + low_quality_text(9, 3000)).encode()])[0]
        < 0.5
    )


def test_scores_edge_case_rows_and_preserves_columns(spark, model):
    docs_df = with_conflicting_columns(
        make_df(spark, [(None, None), (1, ""), (1, ""), (2, "x")]), "score", "note"
    )
    scored_rows = model.score(docs_df).collect()
    assert scored_rows[0].score == scored_rows[1].score == scored_rows[2].score
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert {row.note for row in scored_rows} == {"extra"}
    assert model.keep_good(docs_df).dtypes == docs_df.dtypes


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = make_df(spark, [(1, "one"), (2, "two")])
    scored_df = fit_quality_model(docs_df, make_df(spark, labels, LABEL_SCHEMA)).score(
        docs_df
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([score, score])


def test_handles_minimal_training_set_and_empty_table(spark):
    labels_df = make_df(spark, [(1, 1), (2, 0)], LABEL_SCHEMA)
    minimal_model = fit_quality_model(make_df(spark, [(1, "good"), (2, "")]), labels_df)
    assert 0 < minimal_model.predict([b"good"])[0] < 1
    assert (
        fit_quality_model(make_df(spark, []), labels_df)
        .score(make_df(spark, []))
        .isEmpty()
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    labelled_df = quality_scores(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    metric_exprs = (
        "count(*)",
        "avg(int(predicted = quality))",
        "avg(pow(score - quality, 2))",
    )
    [(count, accuracy, brier_score)] = collect_rows(
        labelled_df.where("held_out").selectExpr(*metric_exprs)
    )
    assert count > 100 and accuracy >= 0.97 and brier_score < 0.03
