import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chicane.llm import queries
from chicane.llm.language import NgramHasher, fit_language_model
from chicane.llm.quality import FourierFeatures, fit_quality_model, isotonic_curve
from chicane.llm.text_statistics import text_statistics
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_dicts,
    make_documents,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import get_data_folder, create_df, collect_sorted_rows


def test_predicts_quality_on_held_out_documents(spark):
    labels = {row["doc_id"]: row["quality"] for row in read_sample_table("labels")}
    scored_rows = collect_dicts(
        queries.quality_scores(spark, get_data_folder("sf0.01"))
    )
    assert len(scored_rows) == len(read_sample_table("documents"))
    for row in scored_rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    for label in (0, 1):
        held_out_predictions = [
            row["predicted"]
            for row in scored_rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert held_out_predictions.count(label) >= 0.8 * len(held_out_predictions)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(30, 3))
    ((_, feature_matrix),) = FourierFeatures.draw(
        np.full(3, 2.0), 20_000, seed=1
    ).blocks(pa.array(points.tolist()))
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=-1) / 8)
    assert np.abs(feature_matrix @ feature_matrix.T - 1 - kernel).max() < 0.03


def test_isotonic_curve_pools_non_monotonic_bins():
    scores, probabilities = isotonic_curve(
        np.array([1, 1, 3, 2]), np.array([0, 1, 6, 6]), np.array([0, 1, 1, 2])
    )
    assert (scores.tolist(), probabilities.tolist()) == ([0, 1.75, 3], [0, 0.5, 1])


def test_quality_model_solves_ridge_normal_equations_and_scores_edge_cases(spark):
    # Synthetic low-quality examples: uppercase words separated by exclamation marks.
    rows = [(generate_text(seed, 80), 1) for seed in range(60)] + [
        (generate_text(seed, 80).upper().replace(" ", "!! "), 0) for seed in range(30)
    ]
    train_df = create_df(
        spark,
        "text string, label int",
        [*rows, rows[0], (None, 0), ("unlabelled", None)],
    )
    train_df = train_df.withColumn("statistics", text_statistics("text"))
    model = fit_quality_model(train_df, features=64, penalty=0.1)

    labeled_table = train_df.dropna(subset="label").toArrow().combine_chunks()
    ((_, feature_matrix),) = model.features.blocks(labeled_table["statistics"].chunk(0))
    gradient = (
        feature_matrix.T
        @ (feature_matrix @ model.weights - labeled_table["label"].to_numpy())
        + 0.1 * model.weights
    )
    assert np.abs(gradient).max() < 1e-8

    test_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(7, 100_000)),
        (8, generate_text(99, 80)),
        (9, rows[-1][0] + "!! NO!!"),
    ]
    scored_rows = collect_dicts(
        model.score(
            with_conflicting_columns(make_documents(spark, test_rows)).withColumn(
                "score", F.lit("old")
            )
        )
    )
    scores = {row["doc_id"]: row["score"] for row in scored_rows}
    assert_conflicting_columns_preserved(scored_rows)
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[0] == scores[1] and scores[8] > 0.9 > 0.1 > scores[9]


def test_quality_score_is_one_half_without_training_data(spark):
    train_df = create_df(spark, "text string, label int", []).withColumn(
        "statistics", text_statistics("text")
    )
    assert collect_sorted_rows(
        fit_quality_model(train_df).score(make_documents(spark, [(1, "any")])), "score"
    ) == [(0.5,)]


def test_predicts_language_on_held_out_documents(spark):
    languages = {row["doc_id"]: row["lang"] for row in read_sample_table("documents")}
    predictions = collect_dicts(
        queries.document_languages(spark, get_data_folder("sf0.01"))
    )
    assert len(predictions) == len(languages)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == languages[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        > 0.97
    )


def test_posteriors_match_reference_naive_bayes(spark):
    def count_ngrams(text):
        padded = "".join(
            char if char.isalpha() else " " for char in f" {text.lower()} "
        )
        ngrams = (
            padded[start : start + size]
            for size in (1, 2)
            for start in range(len(padded) - size + 1)
        )
        return Counter(ngram for ngram in ngrams if ngram.strip())

    train_rows = [
        ("abba cab", "x"),
        ("Bäb, 12", "x"),
        ("cc dab", "y"),
        (None, "y"),
        ("", "y"),
        ("zzz", None),
    ]
    counts_by_language = {
        "x": count_ngrams("abba cab") + count_ngrams("Bäb"),
        "y": count_ngrams("cc dab"),
    }
    vocabulary = counts_by_language["x"] + counts_by_language["y"]
    model = fit_language_model(
        create_df(spark, "text string, lang string", train_rows),
        NgramHasher(longest=2),
        smoothing=1,
    )
    for row in collect_dicts(
        model.identify(make_documents(spark, enumerate(["ab", "C-D", "bä dd z", "z"])))
    ):
        joint = {"x": 2.0, "y": 3.0}
        for language, ngram_counts in counts_by_language.items():
            for ngram in filter(vocabulary.get, count_ngrams(row["text"]).elements()):
                joint[language] *= (ngram_counts[ngram] + 1) / (
                    ngram_counts.total() + len(vocabulary)
                )
        assert row["lang_pred"] == max(joint, key=joint.get)
        assert math.isclose(
            row["score"], max(joint.values()) / sum(joint.values()), rel_tol=1e-5
        )


def test_language_prediction_uses_full_text_and_is_undetermined_without_letters(spark):
    generate_latin, generate_cyrillic = (
        lambda num_words, syllables=syllables: generate_text(1, num_words, syllables)
        for syllables in ("ka ki ku", "ло ми ра")
    )
    model = fit_language_model(
        create_df(
            spark,
            "text string, lang string",
            [(generate_latin(200), "k"), (generate_cyrillic(200), "l")],
        )
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS[:4]),
        (4, "12 ки"),
        (4, "12 ки"),
        (None, generate_latin(60_000) + generate_cyrillic(120_000)),
    ]
    predictions = collect_dicts(
        model.identify(with_conflicting_columns(make_documents(spark, rows)))
    )
    assert_conflicting_columns_preserved(predictions)
    assert [(row["lang_pred"], row["score"] > 0) for row in predictions] == [
        ("und", False)
    ] * 4 + [("l", True)] * 3


def test_language_is_undetermined_without_training_data(spark):
    model = fit_language_model(create_df(spark, "text string, lang string", []))
    assert collect_sorted_rows(
        model.identify(make_documents(spark, [(1, "any")])), "lang_pred", "score"
    ) == [("und", 0.0)]


def test_rejects_matrix_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="max_cells"):
        fit_language_model(
            create_df(spark, "text string, lang string", [("a", "x"), ("b", "y")]),
            max_cells=1 << 18,
        )
