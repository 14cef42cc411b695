"""A document quality classifier trained on trusted documents and the unlabelled corpus, with no negative labels."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.llm.pu_learning import (
    MLPClassifier,
    estimate_prior,
    fit_discriminator,
    fit_non_negative_pu,
)
from moodtide.llm.rows import (
    pack_row,
    deterministic_sample,
    unpack_row,
    clean_utf8_text,
)
from moodtide.llm.text_features import FEATURE_NAMES, text_features
from moodtide.sources.workspace import materialize, temporary_steps

QUALITY_THRESHOLD = 0.7
MAX_EXAMPLES = 10_000

_SCORE_BINS = 1000


@dataclass(frozen=True)
class QualityModel:
    """A ``network`` over ``text_features`` and its training ``prior``, the fraction of high-quality documents.

    A score depends only on the document's full text. Rows are scored independently without a shuffle, so duplicate
    rows get equal scores and an empty input stays empty. A text that is null or has no words scores 0. A model
    fitted without trusted documents has no network and no basis for rejecting anything, so it scores every text 1.
    """

    network: MLPClassifier | None
    prior: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        trusted: DataFrame,
        prior: float | None = None,
        max_examples: int = MAX_EXAMPLES,
    ) -> "QualityModel":
        """Train with the documents whose ``doc_id`` is in ``trusted`` as positives and all documents as unlabelled.

        The network is fitted on at most ``max_examples`` from each set. If ``prior`` is not given, it is estimated
        from the scores of all documents. Null, duplicate and unmatched trusted ids have no effect.
        """
        with temporary_steps():
            return cls.fit_measured(
                extract_features(docs), trusted, prior, max_examples
            )

    @classmethod
    def fit_measured(
        cls,
        features_df: DataFrame,
        trusted: DataFrame,
        prior: float | None = None,
        max_examples: int = MAX_EXAMPLES,
    ) -> "QualityModel":
        """Train like ``fit``, using precomputed features from ``extract_features``."""
        positives_df = materialize(
            features_df.join(trusted.select("doc_id"), "doc_id", "left_semi")
        )
        positives = _to_feature_matrix(
            deterministic_sample(positives_df, max_examples)
            .toArrow()["features"]
            .combine_chunks()
        )
        if not len(positives):
            return cls(None, 1.0)
        unlabelled = _to_feature_matrix(
            deterministic_sample(features_df, max_examples)
            .toArrow()["features"]
            .combine_chunks()
        )
        if prior is None:
            # Estimate the prior on held-out positives, since the discriminator scores its training examples too high.
            train_positives = positives[: len(positives) // 2]
            discriminator = fit_discriminator(
                train_positives if len(train_positives) else positives, unlabelled
            )
            holdout_counts = _score_histogram(
                discriminator, positives_df
            ) - _bin_scores(discriminator.score(train_positives))
            prior = estimate_prior(
                holdout_counts, _score_histogram(discriminator, features_df)
            )
        return cls(fit_non_negative_pu(positives, unlabelled, prior), prior)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace a quality ``score`` column from 0 to 1 (higher is better). Other columns pass through."""
        return docs.withColumn("score", self.score_of(text_features(clean_utf8_text())))

    def keep_good(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Filter to the rows that score at least ``threshold``, leaving all columns unchanged."""
        scored = pack_row(docs, score=self.score_of(text_features(clean_utf8_text())))
        return unpack_row(scored.filter(F.col("score") >= threshold))

    def score_of(self, features: Column) -> Column:
        """Return the quality score expression for a ``text_features`` column."""
        if (network := self.network) is None:
            return F.lit(1.0)
        return _score_features(
            lambda rows: network.score(rows)
            * (rows[:, FEATURE_NAMES.index("word_count")] > 0),
            features,
        )


def extract_features(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id`` and ``features`` so that training and scoring share one scan of the texts."""
    return materialize(
        docs.select("doc_id", text_features(clean_utf8_text()).alias("features"))
    )


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURE_NAMES))


def _score_features(
    score_fn: Callable[[np.ndarray], np.ndarray], features: Column
) -> Column:
    def score_batch(batch: pa.Array) -> pa.Array:
        return pa.array(score_fn(_to_feature_matrix(batch)))

    return F.arrow_udf(score_batch, "double")(features)


def _bin_scores(scores: np.ndarray) -> np.ndarray:
    return np.bincount((scores * _SCORE_BINS).astype(int), minlength=_SCORE_BINS + 1)


def _score_histogram(network: MLPClassifier, features_df: DataFrame) -> np.ndarray:
    counts = np.zeros(_SCORE_BINS + 1, np.int64)
    scores = _score_features(network.score, F.col("features"))
    for bin_index, count in (
        features_df.groupBy(F.floor(scores * _SCORE_BINS)).count().collect()
    ):
        counts[bin_index] = count
    return counts
