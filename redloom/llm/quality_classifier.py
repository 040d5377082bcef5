"""Score document quality with a small neural network over pooled random-indexing word vectors.

The word vectors are trained unsupervised on the whole corpus. The network is trained on a bounded
sample of labelled documents. A document's score depends only on its full text.
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redloom.batches import to_column
from redloom.llm.bloom import bloom_left_join
from redloom.llm.model_files import load_model_parts, save_model_parts
from redloom.llm.network import Network
from redloom.llm.random_indexing import (
    BROADCAST_WORDS,
    POOLED_SIZE,
    PooledVectorFn,
    WordVectors,
)
from redloom.llm.rows import DOC_KEY, document_key, pack_rows, project, unpack_rows
from redloom.llm.vocabulary import join_results
from redloom.session import Materializer, interim_tables, stored

THRESHOLD = 0.7


@dataclass(frozen=True)
class QualityClassifier:
    """Word vectors and a network, or a ``constant`` score if the training data has fewer than two classes."""

    words: WordVectors
    network: Network | None
    constant: float = 1.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 20_000,
        seed: int = 0,
        broadcast_words: int = BROADCAST_WORDS,
        store: Materializer = stored,
    ) -> Self:
        """Train on ``docs`` and ``labels``, which gives a ``quality`` of 1 or 0 for a subset of ``doc_id`` values.

        The network is trained on at most ``max_examples`` labelled documents, sampled by a hash of their id.
        Null ids, other label values and texts without words are ignored, and labels are deduplicated.
        If only one class occurs, its label is the constant score; with no examples, the constant is 1.

        Every word gets a vector, in a table materialized by ``store``. ``broadcast_words`` affects only the query plan.
        """
        words = WordVectors.fit(docs, seed, broadcast_words, store)
        features, targets = _collect_training_examples(
            docs, labels, words, max_examples
        )
        if len(np.unique(targets)) < 2:
            return cls(words, None, float(targets.min(initial=1)))
        return cls(words, Network.fit(features, targets, seed=seed))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability of label 1. Texts without words score 0.

        Each row is scored independently on its full text, so null or duplicate ids, duplicate rows and long texts
        need no special handling. An empty input returns no rows.
        """
        if self.words.are_all_frequent:
            return docs.withColumn(
                "score", self.words.judged_in_place(self._judge, "double")
            )
        scores = self.words.judged_by_join(docs, self._judge, "double")
        return unpack_rows(join_results(docs, scores), score=F.col("result"))

    def filter(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged and without shuffling them."""
        if self.words.are_all_frequent:
            return docs.filter(
                self.words.judged_in_place(self._judge, "double") >= threshold
            )
        with interim_tables(docs.sparkSession) as store:
            scores = self.words.judged_by_join(docs, self._judge, "double", store)
            rejected = stored(
                scores.filter(F.col("result") < threshold).distinct(), "rejected"
            )
        return unpack_rows(
            bloom_left_join(
                pack_rows(docs, **document_key()), rejected, DOC_KEY
            ).filter("result IS NULL")
        )

    def save(self, path: str) -> None:
        """Save the classifier to a new directory."""
        parts = {
            "words": self.words.table,
            "seed": self.words.frequent.seed,
            "constant": self.constant,
        }
        save_model_parts(
            self.words.table.sparkSession,
            path,
            parts | (self.network.parts() if self.network else {}),
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, broadcast_words: int = BROADCAST_WORDS
    ) -> Self:
        """Load a saved classifier. Vectors for rare words are read lazily from ``path`` at scoring time."""
        parts = load_model_parts(spark, path)
        words = WordVectors.of(parts.pop("words"), parts.pop("seed"), broadcast_words)
        constant = parts.pop("constant")
        return cls(words, Network.of_parts(parts) if parts else None, constant)

    @property
    def _judge(self) -> PooledVectorFn:
        return partial(_predict_scores, self.network, self.constant)


def _predict_scores(
    network: Network | None, constant: float, pooled: np.ndarray, n_words: np.ndarray
) -> pa.Array:
    scores = network.probabilities(pooled) if network else constant
    # Round to keep scores deterministic: the low-order bits of a matrix product vary with the block size.
    return pa.array(np.where(n_words > 0, scores, 0.0).round(9))


def _to_feature_column(pooled: np.ndarray, n_words: np.ndarray) -> pa.Array:
    return to_column(pooled[n_words > 0], n_words > 0)


def _collect_training_examples(
    docs: DataFrame, labels: DataFrame, words: WordVectors, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the pooled vectors and labels of at most ``limit`` documents, in an order independent of partitioning."""
    valid_labels = (
        project(labels, "doc_id", label=F.col("quality").try_cast("int"))
        .filter("label IN (0, 1)")
        .distinct()
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    with interim_tables(docs.sparkSession) as store:
        sample = F.broadcast(
            store(
                matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(
                    limit
                ),
                "sample",
            )
        )
        sampled_docs = docs.select("doc_id", "text").join(sample, "doc_id", "left_semi")
        if words.are_all_frequent:
            pooled = project(
                sampled_docs,
                "doc_id",
                result=words.judged_in_place(_to_feature_column, "array<float>"),
            )
        else:
            pooled = words.judged_by_join(
                sampled_docs, _to_feature_column, "array<float>", store
            ).withColumnRenamed("id", "doc_id")
        # Deduplicate by doc_id so that rows sharing an id yield a single feature vector.
        examples = (
            pooled.groupBy("doc_id")
            .agg(F.min("result").alias("inputs"))
            .dropna()
            .join(sample, "doc_id")
        )
        examples = examples.toArrow().sort_by(
            [("doc_id", "ascending"), ("label", "ascending")]
        )
    return (
        pc.list_flatten(examples["inputs"]).to_numpy().reshape(-1, POOLED_SIZE),
        examples["label"].to_numpy(),
    )
