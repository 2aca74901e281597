import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows
from tillwise.llm.quality_classifier import (
    TrainingConfig,
    fit,
    filter_by_quality_score,
    with_quality_scores,
)
from tillwise.sources.local import create_local_dataframe

# Synthetic corruptions used to generate low-quality examples.
CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", "### "),
    lambda text: text.replace(" ", " | "),
)


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, quality int")


def make_mixed_quality_texts(seeds):
    texts = {seed: generate_text(seed, 20 + seed % 300) for seed in seeds}
    return [
        text if seed % 2 else CORRUPTIONS[seed % 3](text)
        for seed, text in texts.items()
    ]


@pytest.fixture(scope="module")
def network(spark):
    labels_df = make_labels_df(
        spark,
        [
            *((seed, seed % 2) for seed in range(200)),
            (1, 1),
            (2, None),
            (None, 0),
            (999, 1),
        ],
    )
    return fit(
        with_conflicting_columns(
            make_documents_df(spark, make_mixed_quality_texts(range(200))), "target"
        ),
        labels_df,
        training=TrainingConfig(steps=120),
    )


def test_classifies_unseen_texts_accurately(spark, network):
    scored_rows = collect_sorted(
        with_quality_scores(
            make_documents_df(spark, make_mixed_quality_texts(range(1000, 1200))),
            network,
        )
    )
    assert (
        np.mean([row["predicted"] == row["doc_id"] % 2 for row in scored_rows]) >= 0.98
    )


def test_learns_to_reject_word_repetition_from_few_examples(spark):
    def make_docs_df(seeds):
        # Replace every tenth text with a synthetic example of repeated words.
        repetitive_texts = {
            seed: " ".join(np.repeat(generate_text(seed, 8).split(), 20))
            for seed in seeds[::10]
        }
        return make_documents_df(
            spark,
            [
                repetitive_texts.get(seed, generate_text(seed, 1 + seed * 7 % 160))
                for seed in seeds
            ],
        )

    labels_df = make_labels_df(
        spark, [(seed, int(seed % 10 > 0)) for seed in range(60)]
    )
    network = fit(
        make_docs_df(range(60)), labels_df, training=TrainingConfig(steps=200)
    )
    scored_rows = collect_sorted(
        with_quality_scores(make_docs_df(range(1000, 1300)), network)
    )
    assert [row["doc_id"] for row in scored_rows if not row["predicted"]] == list(
        range(0, 300, 10)
    )


def test_long_texts_are_not_truncated_for_scoring(spark, network):
    clean_text = generate_text(1, 50_000)
    clean_row, corrupted_row = collect_sorted(
        with_quality_scores(
            make_documents_df(
                spark, [clean_text * 5, clean_text + clean_text.upper() * 4]
            ),
            network,
        )
    )
    assert (clean_row["predicted"], corrupted_row["predicted"]) == (1, 0)


def test_edge_case_scores_depend_only_on_text(spark, network):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS), "score", "predicted"
    )
    rows = collect_sorted(with_quality_scores(docs_df, network))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    assert (
        rows[0]["score"] == rows[1]["score"] and rows[-2]["score"] == rows[-1]["score"]
    )
    expected = [(row["doc_id"], "extra") for row in rows if row["predicted"]]
    assert (
        collect_rows(filter_by_quality_score(docs_df, network), "doc_id", "score")
        == expected
    )
    assert with_quality_scores(make_documents_df(spark, []), network).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(0, 1), (1, 1)], 0.75), ([(0, None), (7, 1)], 0.5)],
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = make_documents_df(spark, ["one", None, "three"])
    assert (
        collect_rows(
            with_quality_scores(docs_df, fit(docs_df, make_labels_df(spark, labels))),
            "score",
        )
        == [(pytest.approx(score),)] * 3
    )


def test_training_sample_is_independent_of_partitioning_and_duplicates(spark):
    docs_df = make_documents_df(spark, make_mixed_quality_texts(range(60)))
    labels_df = make_labels_df(spark, [(seed, seed % 2) for seed in range(60)])
    input_dfs = docs_df, docs_df.union(docs_df).repartition(3).withColumn(
        "lang", F.lit(None)
    )
    expected_weights, actual_weights = (
        fit(df, labels_df, training=TrainingConfig(max_documents=20, steps=3)).weights
        for df in input_dfs
    )
    assert all(
        np.array_equal(expected_weights[name], actual_weights[name])
        for name in expected_weights
    )
