"""Document quality classifier that uses boosted trees with text statistics as features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast

from statloom.functions.arrow import from_matrix, to_matrix
from statloom.functions.numeric import seeded_uniform
from statloom.llm.boosting import Booster, FlatTrees
from statloom.llm.execution import store
from statloom.llm.text_statistics import compute_text_statistics


@dataclass(frozen=True)
class QualityModel:
    """A fitted tree ensemble, small enough to be serialized with every task."""

    trees: FlatTrees

    def score(self, text: Column | str) -> Column:
        """Return the probability of high quality, based only on the text. Null is scored as an empty string."""

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(self.trees.probabilities(compute_text_statistics(texts)))

        return quality_score(text)

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return rows whose ``text`` scores at least ``threshold``. Rows are scored independently, regardless of id."""
        return docs.filter(self.score("text") >= threshold)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    booster: Booster = Booster(),
    seed: int = 0,
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (0 or 1) from the text of the labelled documents.

    Executors compute features for a seeded sample of at most ``max_examples`` documents, and the trees are
    fitted on the driver. Other label values and null ids are ignored. Documents are deduplicated by ``doc_id``,
    and multiple labels for a document are averaged. With no training examples, every text scores 0.5.
    """

    @arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return from_matrix(compute_text_statistics(texts))

    doc_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    doc_labels = store(doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi"))
    rand = seeded_uniform(seed, "doc_id")
    sample = (
        doc_labels.filter(rand * doc_labels.count() < 2 * max_examples)
        .orderBy(rand, "doc_id")
        .limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    features = labelled_docs.select(
        "doc_id", "label", extract_features("text").alias("statistics")
    )
    deduped = features.groupBy("doc_id", "label").agg(
        F.min("statistics").alias("statistics")
    )
    examples = deduped.toArrow().sort_by("doc_id")
    feature_matrix = (
        to_matrix(examples["statistics"]) if len(examples) else np.empty((0, 0))
    )
    return QualityModel(booster.fit(feature_matrix, examples["label"].to_numpy()))
