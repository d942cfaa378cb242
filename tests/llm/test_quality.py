"""Tests the classifier on held-out labels and the rules on reference counts and simulated votes."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from fieldtally.llm import queries
from fieldtally.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from fieldtally.llm.quality_classifier import (
    Gaussian,
    fit_quality_model,
    keep_good_documents,
    score_quality,
)
from fieldtally.llm.quality_rules import apply_quality_rules, measure_texts
from fieldtally.llm.text_statistics import text_statistics
from fieldtally.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_rows
from tests.frames import make_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, split_words

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def make_low_quality_text(seed: int) -> str:
    """Return test prose deliberately degraded in one of three ways."""
    words = prose(seed).split()
    variants = (
        [f"{w}###" for w in words],
        [f"{w.upper()}!!" for w in words],
        words[:2] * 40,
    )
    return " ".join(variants[seed % 3])


MIXED_QUALITY_ROWS = [
    (n, prose(n, 60 + n) if n % 5 else make_low_quality_text(n)) for n in range(150)
]


def test_gaussian_log_density_matches_reference_formula():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    mean = rng.normal(size=3)
    covariance = np.cov(rng.normal(size=(3, 9)))
    distances = [(p - mean) @ np.linalg.solve(covariance, p - mean) for p in points]
    expected = -(np.array(distances) + np.linalg.slogdet(covariance)[1]) / 2
    assert Gaussian.of(mean, covariance).log_density(points) == pytest.approx(expected)


def test_model_trains_on_all_valid_labels_and_classifies_unseen_texts(spark, at_scale):
    labels = [(n, int(n % 5 > 0)) for n in range(100)] + [
        (0, 1),
        (101, None),
        (None, 0),
        (999, 1),
    ]
    docs = documents(spark, MIXED_QUALITY_ROWS)
    model = fit_quality_model(docs, make_df(spark, LABELS_SCHEMA, labels))
    bad_texts = pa.array([text for n, text in MIXED_QUALITY_ROWS[:100] if n % 5 == 0])
    assert model.bad.mean == pytest.approx(text_statistics(bad_texts).mean(0))
    filtered_df = keep_good_documents(docs, model)
    assert filtered_df.columns == docs.columns
    assert_rows(
        filtered_df.select("doc_id"), [(n,) for n, _ in MIXED_QUALITY_ROWS if n % 5]
    )

    scores = [
        row.score
        for row in score_quality(documents(spark, EDGE_CASE_ROWS), model).collect()
    ]
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == scores[1]
    assert score_quality(documents(spark, []), model).isEmpty()


def test_cross_validation_selects_best_shrinkage(spark):
    # Good texts are of medium length, so only a per-class covariance can separate the classes.
    lengths = [[8, 90, 110, 1200][n % 4] for n in range(160)]
    docs = documents(spark, [(n, prose(n, length)) for n, length in enumerate(lengths)])
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(n, int(8 < length < 1200)) for n, length in enumerate(lengths)],
    )
    low_shrinkage = (0.1, 0.1)
    full_shrinkage = (1.0, 1.0)
    expected = fit_quality_model(docs, labels, [low_shrinkage]).good.inverse_factor
    for shrinkages in [low_shrinkage, full_shrinkage], [full_shrinkage, low_shrinkage]:
        best_model = fit_quality_model(docs, labels, shrinkages)
        assert best_model.good.inverse_factor == pytest.approx(expected)
    with pytest.raises(ValueError, match="two folds"):
        fit_quality_model(docs, labels, folds=1)


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, MIXED_QUALITY_ROWS[:6])
    model = fit_quality_model(docs, make_df(spark, LABELS_SCHEMA, labels))
    assert_rows(score_quality(docs, model).select("score"), [(score,)] * 6)


def test_held_out_accuracy_is_high_without_label_leakage(spark, larger_dir, tmp_path):
    scores = queries.quality_scores(spark, larger_dir)
    labelled = scores.join(read_table(spark, larger_dir, "labels"), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in labelled
    )
    for quality in 0, 1:
        correct = [
            r.predicted == quality
            for r in labelled
            if r.held_out and r.quality == quality
        ]
        assert np.mean(correct) >= 0.95

    flipped_labels = make_df(
        spark, LABELS_SCHEMA, [(r.doc_id, r.quality ^ r.held_out) for r in labelled]
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{larger_dir}/documents.parquet")
    assert_rows(queries.quality_scores(spark, str(tmp_path)), scores.collect())


def test_label_model_recovers_simulated_rule_accuracies():
    rng = random.Random(0)
    accuracies = [0.95, 0.85, 0.75, 0.9, 0.55]

    def simulate_votes(true_label: int, wrong_label: int):
        votes = [
            true_label if rng.random() < accuracy else wrong_label
            for accuracy in accuracies
        ]
        return tuple(ABSTAIN if rng.random() < 0.2 else vote for vote in votes)

    label_pairs = rng.choices([(GOOD, BAD), (BAD, GOOD)], [0.7, 0.3], k=20_000)
    model = fit_label_model(
        Counter(simulate_votes(*pair) for pair in label_pairs), len(accuracies)
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert [model.accuracy(rule) for rule in range(5)] == pytest.approx(
        accuracies, abs=0.02
    )
    assert model.posterior((GOOD, ABSTAIN, BAD, ABSTAIN, BAD)) > 0.5


def test_label_model_raises_if_not_converged():
    with pytest.raises(RuntimeError, match="settled"):
        fit_label_model({(GOOD, BAD): 50, (BAD, BAD): 20}, 2, max_iterations=1)


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, t in enumerate(trigrams)
        if counts[t] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


@pytest.mark.parametrize("empty", [False, True])
def test_metrics_match_reference_implementation(spark, empty):
    rng = random.Random(1)
    noise = [
        "".join(rng.choices(["a ", "b ", "#\n", "\n", "\r"], k=n))
        for n in range(0, 120, 3)
    ]
    rows = [] if empty else [*EDGE_CASE_ROWS, *enumerate(noise, 1000)]
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    result_df = apply_quality_rules(documents(spark, rows))
    assert_rows(
        result_df.select("doc_id", *metric_cols),
        [(r[0], *reference_quality_metrics(r[1])) for r in rows],
    )
    assert result_df.where("base_failed AND kept").isEmpty()


def test_single_weak_rule_violation_does_not_reject_document(spark):
    repetitive_text = prose(1, 100) + "\nla" * 6
    result_df = apply_quality_rules(
        documents(spark, [*MIXED_QUALITY_ROWS, (999, repetitive_text)])
    )
    assert result_df.where("doc_id = 999 AND n_dup_lines > 0.5 * n_lines").count() == 1
    assert_rows(result_df.where("NOT kept").select("doc_id"), zip(range(0, 150, 5)))


def test_clean_corpus_has_no_rejected_documents(spark):
    clean_docs = documents(
        spark, [(n, text) for n, text in MIXED_QUALITY_ROWS if n % 5]
    )
    assert apply_quality_rules(clean_docs).where("NOT kept").isEmpty()


def test_metrics_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    metrics_df = measure_texts(read_table(spark, sample_dir, "documents"))
    plan = metrics_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)


def test_sample_verdicts_agree_with_labels(spark, larger_dir):
    verdicts = queries.quality_verdicts(spark, larger_dir)
    assert_matches_sql(
        verdicts.drop("kept", "probability"), larger_dir, queries.TEXT_MEASURES_SQL
    )
    labels = read_table(spark, larger_dir, "labels")
    labelled_df = verdicts.where("NOT base_failed").join(labels, "doc_id")
    keep_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[0] <= 0.05 and keep_rates[1] >= 0.99
