"""A toxicity classifier: logistic regression over hashed word features, trained with FTRL-Proximal.

FTRL uses per-coordinate learning rates, and L1 regularization keeps the weights sparse (McMahan et al.,
"Ad Click Prediction: a View from the Trenches", KDD 2013). Shards are trained in parallel from the same initial
state, and their states are averaged after each epoch. The size of all collected or broadcast data is bounded by
the fixed number of hashed features.

Toxic text typically contains a few rare abusive words among many ordinary ones. Binary features are therefore
scaled by how skewed their label distribution is, and each update drops a random half of an example's features so
that frequent words cannot mask rare ones (both techniques follow Wang and Manning, 2012 and 2013).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duskline.llm.arrays import mix64, pair_hashes, run_bounds
from duskline.llm.batches import Batches, iter_text_slices
from duskline.llm.exchange import concat_records, pack, build_records, unpack
from duskline.llm.expressions import doc_id, text_bytes
from duskline.llm.frames import releasing_shuffles
from duskline.llm.words import ALPHANUMERIC, Words
from duskline.scratch import materialized

# Word pairs far outnumber words, so they hash into a separate index range to avoid colliding with word features.
_NUM_WORD_FEATURES = 1 << 23
_NUM_PAIR_FEATURES = 1 << 20
_BIAS_INDEX = _NUM_WORD_FEATURES + _NUM_PAIR_FEATURES
_NUM_FEATURES = _BIAS_INDEX + 1
_STEM_BYTES = 5
_MAX_SKIP = 2

# A sparse table entry: a feature index and two values, either toxic and total example counts or FTRL's z and n.
_SPARSE_DTYPE = np.dtype([("coordinate", "i4"), ("numbers", "f4", 2)])
# Number of feature indices per chunk when summing tables across shards.
_CHUNK_SIZE = 1 << 21
_CHUNK_SCHEMA = "piece long, table binary"
# Smoothing prior: the number of pseudo-examples at the base toxicity rate added to each feature.
_PRIOR_EXAMPLES = 4

# Updates a table of two values per feature in place from a shard's (feature indices, label, random seed) tuples.
UpdateFn = Callable[[np.ndarray, Iterator[tuple[np.ndarray, int, int]]], None]


def hashed_features(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, feature indices) for each feature type: bias, words, stems, bigrams and skip-grams."""
    words = Words.split(
        [text.decode(errors="replace").lower().encode() for text in texts], ALPHANUMERIC
    )
    text_indices = np.repeat(np.arange(len(texts)), words.counts)
    hashes = words.hashes()
    yield np.arange(len(texts)), np.full(len(texts), _BIAS_INDEX)
    for unigram_hashes in (hashes, mix64(words.beginnings(_STEM_BYTES))):
        yield text_indices, (unigram_hashes % _NUM_WORD_FEATURES).view(np.int64)
    for distance in range(1, _MAX_SKIP + 2):
        same_text = text_indices[:-distance] == text_indices[distance:]
        pairs = pair_hashes(
            hashes[:-distance] + np.uint64(distance), hashes[distance:]
        )[same_text]
        yield text_indices[distance:][same_text], _NUM_WORD_FEATURES + (
            pairs % _NUM_PAIR_FEATURES
        ).view(np.int64)


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 5.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.02
    epochs: int = 6
    dropout: float = 0.5

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights from the FTRL state in closed form."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def learn(
        self,
        state: np.ndarray,
        feature_indices: np.ndarray,
        values: np.ndarray,
        label: int,
    ) -> None:
        """Update *z* and *n* in ``state`` in place for one example, given its feature indices and values."""
        z, n = state.take(feature_indices, 0).T
        weights = self.weights(z, n)
        gradient = (_logistic((weights * values).sum()) - label) * values
        new_n = n + gradient**2
        state[feature_indices, 0] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[feature_indices, 1] = new_n


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model, stored as its nonzero ``weights`` and their feature indices (``coordinates``)."""

    coordinates: np.ndarray
    weights: np.ndarray

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        ftrl: FtrlConfig = FtrlConfig(),
        max_examples: int = 40_000,
        shard_examples: int = 8_000,
    ) -> "ToxicityModel":
        """Train on the texts of at most ``max_examples`` ids from ``labels`` (``doc_id``, ``toxic``), sampled by hash.

        Label rows with a null are ignored, and an id with conflicting labels is treated as toxic. With no training
        examples, the model gives every text a low score.
        """
        doc_labels = labels.select(
            doc_id(), (F.col("toxic").cast("int") > 0).cast("int").alias("label")
        ).dropna()
        doc_labels = (
            doc_labels.groupBy("doc_id")
            .agg(F.max("label").alias("label"))
            .withColumn("turn", F.xxhash64("doc_id"))
        )
        sample = F.broadcast(doc_labels.orderBy("turn", "doc_id").limit(max_examples))
        examples = documents.select(doc_id(), text_bytes()).join(sample, "doc_id")
        with releasing_shuffles(documents.sparkSession), materialized(
            examples
        ) as examples:
            if not (
                num_shards := math.ceil(
                    min(examples.count(), max_examples) / shard_examples
                )
            ):
                return cls(np.empty(0, np.int32), np.empty(0, np.float32))
            feature_values = _compute_feature_values(examples, num_shards)
            state = _train_ftrl(examples, num_shards, feature_values, ftrl)
        weights = (
            ftrl.weights(*state["numbers"].T) * feature_values[state["coordinate"]]
        )
        return cls(state["coordinate"][weights != 0], weights[weights != 0])

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability that the full text is toxic, per row without a shuffle.

        The score depends only on the text: ids may be null or duplicated, and other columns are ignored. A null or
        empty text is scored from the bias term alone.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(
            (self.coordinates, self.weights)
        )

        def predict(batches: Batches) -> Batches:
            model_indices, weights = broadcast_model.value
            has_weight = np.zeros(_NUM_FEATURES, bool)
            has_weight[model_indices] = True
            for batch in iter_text_slices(batches):
                text_indices, feature_indices = _distinct_features(batch, has_weight)
                margins = np.bincount(
                    text_indices,
                    weights[np.searchsorted(model_indices, feature_indices)],
                    len(batch),
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "score": _logistic(margins)}
                )

        return documents.select(doc_id(), text_bytes()).mapInArrow(
            predict, "doc_id long, score double"
        )


def _logistic(margin: np.ndarray) -> np.ndarray:
    """Convert a margin to a probability. The sigmoid is shifted so that a zero margin gives a low probability."""
    return (1 + np.tanh((margin - 2) / 2)) / 2


def _distinct_features(
    batch: pa.RecordBatch, feature_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text, feature) index pairs as two arrays, optionally filtered by ``feature_mask``."""
    keys = []
    for text_indices, feature_indices in hashed_features(batch["text"].to_pylist()):
        selected = (
            slice(None) if feature_mask is None else feature_mask[feature_indices]
        )
        keys.append(text_indices[selected] << 32 | feature_indices[selected])
    keys = np.sort(np.concatenate(keys))
    keys = keys[run_bounds(keys)[:-1]]
    return keys >> 32, keys & (1 << 32) - 1


def _compute_feature_values(examples: DataFrame, num_shards: int) -> np.ndarray:
    """Return the absolute difference between each feature's smoothed toxicity rate and the base rate."""

    def count_labels(
        table: np.ndarray, shard: Iterator[tuple[np.ndarray, int, int]]
    ) -> None:
        for feature_indices, label, _ in shard:
            table[feature_indices] += np.float32([label, 1])

    counts = _sum_over_shards(
        examples, num_shards, np.empty(0, _SPARSE_DTYPE), count_labels
    )
    toxic_counts, total_counts = counts["numbers"].T
    base_rate = toxic_counts[-1] / total_counts[-1]
    values = np.zeros(_NUM_FEATURES, np.float16)
    values[counts["coordinate"]] = np.abs(toxic_counts - base_rate * total_counts) / (
        total_counts + _PRIOR_EXAMPLES
    )
    values[_BIAS_INDEX] = 1
    return values


def _train_ftrl(
    examples: DataFrame, num_shards: int, feature_values: np.ndarray, ftrl: FtrlConfig
) -> np.ndarray:
    broadcast_values = examples.sparkSession.sparkContext.broadcast(
        pack(feature_values)
    )

    def train_shard(
        table: np.ndarray, shard: Iterator[tuple[np.ndarray, int, int]]
    ) -> None:
        values = unpack(broadcast_values.value, np.float16)
        for feature_indices, label, seed in shard:
            draws = np.random.default_rng(abs(seed)).random(len(feature_indices))
            active_indices = feature_indices[
                (draws >= ftrl.dropout) | (feature_indices == _BIAS_INDEX)
            ]
            ftrl.learn(
                table, active_indices, values[active_indices].astype(np.float32), label
            )

    state = np.empty(0, _SPARSE_DTYPE)
    for epoch in range(ftrl.epochs):
        state = _sum_over_shards(
            examples.withColumn("turn", F.xxhash64("turn", F.lit(epoch))),
            num_shards,
            state,
            train_shard,
        )
        state["numbers"] /= num_shards
    broadcast_values.destroy()
    return state


def _sum_over_shards(
    examples: DataFrame, num_shards: int, initial_table: np.ndarray, update_fn: UpdateFn
) -> np.ndarray:
    """Update one copy of a sparse table per shard, processing examples in ``turn`` order, and sum the results."""
    broadcast_table = examples.sparkSession.sparkContext.broadcast(pack(initial_table))

    def run_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _sum_packed_tables([broadcast_table.value])
        shard = pa.Table.from_batches(batches).sort_by(
            [("turn", "ascending"), ("text", "ascending")]
        )
        update_fn(table, _iter_examples(shard))
        sparse = _to_sparse(table)
        chunks = np.split(
            sparse,
            np.searchsorted(
                sparse["coordinate"], range(_CHUNK_SIZE, _NUM_FEATURES, _CHUNK_SIZE)
            ),
        )
        yield pa.record_batch(
            {"piece": range(len(chunks)), "table": list(map(pack, chunks))}
        )

    def sum_chunks(chunks: pa.Table) -> pa.Table:
        total = _to_sparse(_sum_packed_tables(sorted(chunks["table"].to_pylist())))
        return pa.table({"piece": chunks["piece"][:1], "table": [pack(total)]})

    sharded = examples.withColumn(
        "shard", F.pmod("turn", F.lit(num_shards)).cast("int")
    ).repartitionById(num_shards, "shard")
    shard_chunks = sharded.groupBy("shard").applyInArrow(run_shard, _CHUNK_SCHEMA)
    totals = (
        shard_chunks.groupBy("piece").applyInArrow(sum_chunks, _CHUNK_SCHEMA).collect()
    )
    broadcast_table.destroy()
    return concat_records([unpack(table, _SPARSE_DTYPE) for _, table in sorted(totals)])


def _iter_examples(shard: pa.Table) -> Iterator[tuple[np.ndarray, int, int]]:
    for batch in iter_text_slices(shard.to_batches()):
        text_indices, feature_indices = _distinct_features(batch)
        features = np.split(feature_indices, run_bounds(text_indices)[1:-1])
        yield from zip(features, batch["label"].to_pylist(), batch["turn"].to_pylist())


def _sum_packed_tables(packed_tables: list[bytes]) -> np.ndarray:
    total = np.zeros((_NUM_FEATURES, 2), np.float32)
    for packed in packed_tables:
        table = unpack(packed, _SPARSE_DTYPE)
        total[table["coordinate"]] += table["numbers"]
    return total


def _to_sparse(table: np.ndarray) -> np.ndarray:
    nonzero_indices = np.flatnonzero(table[:, 1])
    return build_records(_SPARSE_DTYPE, nonzero_indices, table[nonzero_indices])
