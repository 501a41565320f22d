"""Toxicity scoring by weak supervision.

Lexicon and pattern labeling functions vote on every document. A generative label model combines the votes into a
posterior using their estimated accuracies and correlations. A logistic regression on the underlying cue counts and
densities is then trained on these soft labels.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    exp,
    greatest,
    inline,
    lit,
    log1p,
    struct,
    xxhash64,
    zip_with,
)

from routelens.llm.label_model import LabelModel
from routelens.llm.lexicon_mining import MINED_LEXICONS, mine_lexicons
from routelens.llm.rows import (
    bind_once,
    extend,
    limit_arrow_batches,
    select_named,
    written_steps,
)
from routelens.llm.toxic_cues import (
    PATTERNS,
    SEED_LEXICONS,
    Lexicon,
    count_cues,
    cue_names,
)
from routelens.plans.parameters import create_parameter_df
from routelens.plans.scratch import materialize, materialize_and_count

_EXAMPLES_PER_TASK = 200_000
# Label smoothing keeps probabilities away from 0 and 1, so the regression always sees both classes.
_PROBABILITY_EPSILON = 1e-4


class LabelingFunction(NamedTuple):
    """Votes toxic if a cue occurs at least `min_count` times, and at least `min_rate` times per word."""

    name: str
    cue: str
    min_count: int = 1
    min_rate: float = 0.0


LABELING_FUNCTIONS = (
    *(
        LabelingFunction(cue, cue, min_rate=0.001)
        for cue in (*SEED_LEXICONS, *MINED_LEXICONS)
    ),
    *(LabelingFunction(cue, cue) for cue in PATTERNS),
    LabelingFunction("varied_abuse", "distinct_listed_words", min_count=3),
    LabelingFunction("repeated_abuse", "listed_words", min_count=2, min_rate=0.003),
    LabelingFunction("dense_abuse", "listed_words", min_count=2, min_rate=0.01),
)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over cues, with the `label_model` over `LABELING_FUNCTIONS` used to train it."""

    lexicons: Mapping[str, Lexicon]
    weights: Sequence[float]
    intercept: float
    label_model: LabelModel | None

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add `score`, from 0 to 1, and `predicted`, which is 1 if the score is at least 0.5.

        The score depends only on the full text and needs no shuffle, so identical texts get the same score and ids may
        be null or duplicated. Null and empty texts score the same as texts with no cues.
        """

        def build_output_columns(score: Column) -> dict[str, Column]:
            return {"score": score, "predicted": (score >= 0.5).cast("int")}

        return extend(docs, self._score(docs, text_column), build_output_columns)

    def reject(
        self, docs: DataFrame, threshold: float = 0.5, text_column: str = "text"
    ) -> DataFrame:
        """Filter out toxic rows, returning those that score below `threshold` unchanged."""
        return docs.filter(self._score(docs, text_column) < threshold)

    def _score(self, docs: DataFrame, text_column: str) -> Column:
        limit_arrow_batches(docs.sparkSession)
        features = _build_features(
            count_cues(text_column, self.lexicons), self.lexicons
        )
        terms = zip_with(
            features, lit(list(self.weights)), lambda feature, weight: feature * weight
        )
        return 1 / (
            1
            + exp(-aggregate(terms, lit(self.intercept), lambda acc, term: acc + term))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    max_labelled: int = 20_000,
    max_lexicon_entries: int = 20_000,
    regularization: float = 1e-3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a toxicity model on `docs`, with optional `labels` (id and `toxic`, 0 or 1) for some of them.

    Four lexicons are mined from at most `max_labelled` labelled ids, sampled by hash. The label model and the
    classifier train on all documents, and a known label overrides the posterior. Null and unmatched labels are
    ignored, and conflicting labels resolve to toxic. Without labels, only the seed lexicons and patterns provide
    supervision; without documents, the model predicts non-toxic for every input.
    """
    spark = docs.sparkSession
    texts = select_named(docs, id=col(id_column), text=coalesce(text_column, lit("")))
    if labels is None:
        labels = create_parameter_df(spark, [], f"`{id_column}` long, toxic int")
    known_labels = select_named(
        labels, id=col(id_column), toxic=col("toxic").cast("boolean")
    ).dropna()
    with written_steps(spark):
        known_labels = materialize(
            known_labels.groupBy("id").agg(F.max("toxic").alias("toxic"))
        )
        sampled_labels = broadcast(
            known_labels.orderBy(xxhash64("id"), "id").limit(max_labelled)
        )
        lexicons = {
            **SEED_LEXICONS,
            **mine_lexicons(texts.join(sampled_labels, "id"), max_lexicon_entries),
        }

        cue_counts = texts.select(
            "id", count_cues("text", lexicons).alias("cues")
        ).join(known_labels, "id", "left")
        cue_groups, n_groups = materialize_and_count(
            cue_counts.groupBy("cues", "toxic").agg(F.count("*").alias("documents"))
        )
        if not n_groups:
            return ToxicityModel(
                lexicons,
                [0.0] * 2 * len(cue_names(lexicons)),
                float(np.log(_PROBABILITY_EPSILON)),
                None,
            )
        label_model, labelled_groups = _fit_and_apply_label_model(cue_groups)
        examples = _build_weighted_examples(labelled_groups, lexicons).coalesce(
            1 + n_groups // _EXAMPLES_PER_TASK
        )
        classifier = LogisticRegression(
            weightCol="weight", regParam=regularization, maxIter=30
        ).fit(examples)
    return ToxicityModel(
        lexicons,
        classifier.coefficients.toArray().tolist(),
        classifier.intercept,
        label_model,
    )


def _fit_and_apply_label_model(cue_groups: DataFrame) -> tuple[LabelModel, DataFrame]:
    """Fit the label model on vote pattern counts (at most 3 * 2 ** len(LABELING_FUNCTIONS) rows) and apply it."""

    def votes_toxic(lf: LabelingFunction) -> Column:
        return col("cues")[lf.cue] >= greatest(
            lit(lf.min_count), col("cues.n_words") * lf.min_rate
        )

    with_votes = cue_groups.withColumn(
        "ballot",
        sum(
            votes_toxic(lf).cast("int") * 2**bit
            for bit, lf in enumerate(LABELING_FUNCTIONS)
        ),
    )
    vote_counts = (
        with_votes.groupBy("ballot", col("toxic").cast("double"))
        .agg(F.sum("documents"))
        .toArrow()
    )
    vote_bitmasks, known_labels, counts = (
        column.to_numpy() for column in vote_counts.columns
    )
    votes = vote_bitmasks[:, None] >> np.arange(len(LABELING_FUNCTIONS)) & 1
    model = LabelModel.fit(votes, counts, known_labels)
    posteriors = dict(
        zip(vote_bitmasks.tolist(), model.posterior(votes).tolist(), strict=True)
    )
    posterior_lookup = create_parameter_df(
        cue_groups.sparkSession, posteriors.items(), "ballot int, posterior double"
    )
    return model, with_votes.join(broadcast(posterior_lookup), "ballot")


def _build_weighted_examples(
    labelled_groups: DataFrame, lexicons: Mapping[str, Lexicon]
) -> DataFrame:
    """Expand each row into a toxic and a non-toxic example, weighted by class probability and document count."""
    p_toxic = _PROBABILITY_EPSILON + (1 - 2 * _PROBABILITY_EPSILON) * coalesce(
        col("toxic").cast("double"), "posterior"
    )
    weighted_labels = [
        struct(
            lit(label).alias("label"), (probability * col("documents")).alias("weight")
        )
        for label, probability in ((1.0, p_toxic), (0.0, 1 - p_toxic))
    ]
    features = array_to_vector(_build_features(col("cues"), lexicons))
    return labelled_groups.select(
        features.alias("features"), inline(array(*weighted_labels))
    )


def _build_features(cues: Column, lexicons: Mapping[str, Lexicon]) -> Column:
    """Return log-scaled cue counts and densities. The length is smoothed so one word can't dominate a short text."""

    def to_log_features(cue_counts: Column) -> Column:
        counts = [cue_counts[name] for name in cue_names(lexicons)]
        densities = [count * 200 / (cue_counts["n_words"] + 100) for count in counts]
        return array(*map(log1p, counts + densities))

    return bind_once(cues, to_log_features)
