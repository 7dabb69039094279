"""Grade the toxicity of texts by cumulative-link ordinal regression (McCullagh, 1980).

A linear model over term and stem features gives each text a single score. Ordered thresholds convert that score
into the probability of exceeding each grade, ``sigmoid(score - threshold)``, which gives the expected severity.
The model is fitted to a bounded sample; scoring is one pass over the corpus, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    broadcast,
    col,
    count_if,
    explode,
    expr,
    inline,
    lit,
    log,
    sqrt,
    xxhash64,
)

from galewire.llm.batches import Terms, split_batches, list_array_from_offsets
from galewire.llm.fitting import minimize
from galewire.llm.frames import wrap_row, read_table, prepare_text_for_udf, unwrap_row
from galewire.operators.sizing import MeasuredFrame, measure

_NUM_FEATURES = 2**22
# Term prefixes are features too, so the model generalizes to word forms missing from the training data.
_STEM_LENGTHS = (3, 5, 7)
# Added to each text's word count to smooth its rates, so that one word can't dominate a short text's score.
_PRIOR_WORDS = 100
# How overrepresented a feature must be in toxic texts to be selected, in standard errors.
_MIN_FEATURE_SCORE = 1.5


@dataclass(frozen=True)
class SeverityModel:
    """Fitted model. ``thresholds[k]`` separates ``grades[k]`` and ``grades[k + 1]``; unlisted features have weight 0."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's row index and hashed features, and each text's factor from counts to rates per 100 words."""
    terms = Terms(texts)
    hashes = np.stack(
        [terms.hashes(), *(terms.hashes(length) + length for length in _STEM_LENGTHS)]
    )
    return (
        terms.rows,
        (hashes % _NUM_FEATURES).view(np.int64),
        100 / (terms.per_text + _PRIOR_WORDS),
    )


def _labelled_rates(
    docs: DataFrame, grades: DataFrame, sample_size: int
) -> MeasuredFrame:
    """Compute ``features`` and ``rates`` for a labelled sample, measuring its ``toxic`` and ``clean`` feature totals."""

    @arrow_udf("features array<int>, rates array<float>")
    def vectorize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in split_batches(batches):
            rows, features, rate_scale = _extract_features(texts)
            keys, counts = np.unique(
                rows * _NUM_FEATURES + features, return_counts=True
            )
            rows, features = np.divmod(keys, _NUM_FEATURES)
            offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
            columns = features.astype(np.int32), (counts * rate_scale[rows]).astype(
                np.float32
            )
            yield pa.StructArray.from_arrays(
                [list_array_from_offsets(offsets, column) for column in columns],
                ["features", "rates"],
            )

    labels = (
        grades.select("doc_id", "grade")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
    )
    labels = labels.join(docs.select("doc_id").distinct(), "doc_id")
    sample = measure(
        labels.orderBy(xxhash64("doc_id"), "doc_id").limit(sample_size),
        lowest=F.min("grade"),
    )
    texts = docs.select("doc_id", prepare_text_for_udf("text").alias("text")).join(
        broadcast(sample.frame), "doc_id"
    )
    texts = texts.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))
    vectorized = texts.select("doc_id", "grade", vectorize("text").alias("described"))
    is_toxic = col("grade") > lit(sample.figures["lowest"])
    return measure(
        vectorized.select("doc_id", "grade", is_toxic.alias("is_toxic"), "described.*"),
        toxic=expr("coalesce(sum(if(is_toxic, size(rates), 0)), 0)"),
        clean=expr("coalesce(sum(if(is_toxic, 0, size(rates))), 0)"),
    )


def _select_features(sample: MeasuredFrame, max_features: int) -> MeasuredFrame:
    """Select the features most significantly overrepresented in toxic texts, with their log-count ``ratio``."""
    by_feature = sample.frame.select(
        "is_toxic", explode("features").alias("feature")
    ).groupBy("feature")
    counts = by_feature.agg(
        count_if("is_toxic").alias("toxic"), count_if(~col("is_toxic")).alias("clean")
    )
    expected = col("clean") * (
        sample.figures["toxic"] / max(sample.figures["clean"], 1)
    )
    ratios = counts.withColumn("ratio", log((col("toxic") + 0.5) / (expected + 0.5)))
    score = col("ratio") * sqrt(col("toxic") - 1)
    significant = ratios.filter("toxic > 1").filter(score > _MIN_FEATURE_SCORE)
    return measure(
        significant.orderBy(score.desc(), "feature")
        .limit(max_features)
        .select("feature", "ratio")
    )


def _fit(labels: pa.Table, rates: pa.Table, penalty: float) -> SeverityModel:
    grades, level = np.unique(labels["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return SeverityModel(
            grades if len(grades) else np.zeros(1),
            np.zeros(0),
            np.zeros(0, int),
            np.zeros(0),
        )
    rows = np.searchsorted(labels["doc_id"].to_numpy(), rates["doc_id"].to_numpy())
    features, first_indices, columns = np.unique(
        rates["feature"].to_numpy(), return_index=True, return_inverse=True
    )
    # Scale by the log-count ratios (Wang and Manning, 2012) so that informative features are regularized less.
    scale = rates["ratio"].to_numpy()[first_indices]
    values = rates["rate"].to_numpy() * scale[columns]

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the weights and the threshold increments, keeping the gaps between thresholds positive."""
        weights, first_threshold, log_gaps = np.split(
            params, [len(features), len(features) + 1]
        )
        return weights, np.concatenate(
            [first_threshold, np.exp(log_gaps.clip(-30, 30))]
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, increments = unpack_params(params)
        score = np.bincount(rows, values * weights[columns], len(labels))
        thresholds = np.concatenate([[-np.inf], np.cumsum(increments), [np.inf]])
        lower = thresholds[level] - score
        upper = thresholds[level + 1] - score
        gap_factor = -np.expm1(-np.diff(thresholds))[level]
        neg_log_likelihood = (
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        )
        grad_upper = 1 - 1 / gap_factor - _sigmoid(-upper)
        grad_lower = 1 / gap_factor - 1 + _sigmoid(lower)
        grad_weights = penalty * weights - np.bincount(
            columns, values * (grad_upper + grad_lower)[rows], len(features)
        )
        grad_thresholds = (
            np.bincount(level, grad_upper)[:-1] + np.bincount(level, grad_lower)[1:]
        )
        grad_increments = np.cumsum(grad_thresholds[::-1])[::-1] * np.concatenate(
            [[1], increments[1:]]
        )
        return neg_log_likelihood.sum() + penalty * (
            weights @ weights
        ) / 2, np.concatenate([grad_weights, grad_increments])

    weights, increments = unpack_params(
        minimize(loss_and_gradient, np.zeros(len(features) + len(grades) - 1))
    )
    return SeverityModel(grades, np.cumsum(increments), features, weights * scale)


def fit_severity(
    docs: DataFrame,
    grades: DataFrame,
    sample_size: int = 20_000,
    max_features: int = 4096,
    penalty: float = 0.1,
) -> SeverityModel:
    """Fit a model to ``docs`` (``doc_id``, ``text``) and ``grades`` (``doc_id``, ``grade``). The lowest grade is clean.

    Samples at most ``sample_size`` labelled documents by a hash of their ids, and selects at most
    ``max_features`` features. Only those features' rates are collected to the driver, regardless of text length.
    Labels containing nulls are ignored. Duplicate ids are reduced to their maximum grade and maximum
    text. With only one distinct grade, the model always predicts it; with none, it predicts 0.
    """
    sample = _labelled_rates(docs, grades, sample_size)
    selected_features = broadcast(_select_features(sample, max_features).frame)
    entries = inline(arrays_zip("features", "rates")).alias("feature", "rate")
    rates = (
        sample.frame.select("doc_id", entries)
        .join(selected_features, "feature")
        .toArrow()
    )
    labels = sample.frame.select("doc_id", "grade").toArrow()
    return _fit(labels.sort_by("doc_id"), rates.sort_by("doc_id"), penalty)


def with_severity(
    docs: DataFrame, model: SeverityModel, reject_above: float = 0.5
) -> DataFrame:
    """Add ``expected_severity``, the median ``grade``, ``toxic_probability`` and the ``is_toxic`` flag.

    The probability is that of any grade above the lowest. Every row is scored independently on its full
    ``text``, regardless of its id or duplicates. Null text is treated as empty, so its prediction depends
    only on the thresholds. Existing columns with the output names are replaced, and others are preserved.
    """

    @arrow_udf("severity double, grade int, probability double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros(_NUM_FEATURES, np.float32)
        weights[model.features] = model.weights
        for texts in split_batches(batches):
            rows, features, rate_scale = _extract_features(texts)
            scores = (
                np.bincount(rows, weights[features].sum(axis=0), len(texts))
                * rate_scale
            )
            exceedance_probs = _sigmoid(scores[:, None] - model.thresholds)
            results = {
                "severity": model.grades[0]
                + (exceedance_probs * np.diff(model.grades)).sum(axis=1),
                "grade": model.grades[(exceedance_probs > 0.5).sum(axis=1)].astype(
                    np.int32
                ),
                "probability": exceedance_probs.max(axis=1, initial=0.0),
            }
            yield pa.record_batch(results).to_struct_array()

    return unwrap_row(
        wrap_row(docs, predict(prepare_text_for_udf("text")).alias("judged")),
        expected_severity=col("judged.severity"),
        grade=col("judged.grade"),
        toxic_probability=col("judged.probability"),
        is_toxic=col("judged.probability") > reject_above,
    )


def drop_toxic(
    docs: DataFrame, model: SeverityModel, reject_above: float = 0.5
) -> DataFrame:
    """Drop the rows that :func:`with_severity` flags as toxic, preserving the input columns."""
    scored = with_severity(wrap_row(docs, "text"), model, reject_above)
    return unwrap_row(scored.filter("NOT is_toxic"))


def corpus_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Fit a model to a corpus's labels: grade 0 is clean, 1 is toxic, and 2 is toxic with a quality of zero."""
    grade_sql = "CASE WHEN toxic = 0 THEN 0 WHEN toxic > 0 THEN if(quality <=> 0, 2, 1) END AS grade"
    grades = read_table(spark, data_dir, "labels").selectExpr("doc_id", grade_sql)
    return fit_severity(read_table(spark, data_dir, "documents"), grades)


def document_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity and whether it is flagged as toxic."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_severity(docs, corpus_model(spark, data_dir)).drop("text")
