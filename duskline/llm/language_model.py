"""Train a corpus-wide trigram language model, store it in sharded Elias-Fano tries, and score texts with it.

Texts are split on whitespace with A-Z lower-cased, followed by one end token, which is also the context of the first
word. Each n-gram order is smoothed towards the next lower order with a Dirichlet prior (MacKay and Peto, 1995)::

    P(w)       = (c(w) + 1) / (N + V + 1)
    P(w | v)   = (c(v w) + b(v) P(w)) / (c(v) + b(v))
    P(w | u v) = (c(u v w) + t P(w | v)) / (c(u v) + t)

No n-gram is pruned. The trie stores n-grams in reverse order (*w*, *v*, *u*) and is sharded by the bigram *v w*.
Frequent bigrams are salted with *u* to avoid skew. The backoff weight ``t / (c(u v) + t)`` is applied one token early,
at the bigram it depends on. This leaves a text's total unchanged, and each token needs just one lookup in one shard,
so scoring shuffles the tokens rather than the model.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duskline.folders import Folder
from duskline.llm.arrays import lengths_to_offsets, mix64, pair_hashes, run_bounds
from duskline.llm.batches import Batches, iter_rows
from duskline.llm.exchange import (
    RECORDS_PER_BUCKET,
    PAYLOAD_SCHEMA,
    Exchange,
    bucket_count,
    pack,
    build_records,
    unpack,
)
from duskline.llm.frames import releasing_shuffles, broadcast_with_code
from duskline.llm.ngram_trie import Level, Trie, distinct_children
from duskline.llm.vocabulary import (
    UNKNOWN_WORD_ID,
    WordCounts,
    count_words,
    encode_blocks,
    token_blocks,
)
from duskline.scratch import (
    materialize,
    materialized,
    create_scratch_folder,
    materialize_to_parquet,
)

# Probabilities are stored as costs: -log10 quantized to steps of 1/32, about nine bits each.
_STEPS_PER_DECADE = 32
# Building or searching a trie needs about twenty temporary arrays of this length.
_SHARD_TOKENS = 600_000
# A frequent bigram must reach both this count and a minimum share of the corpus, which caps the number of them.
_BUSY_PAIR_COUNT = RECORDS_PER_BUCKET // 10
_MOST_BUSY_PAIRS = 4_000_000

_ANSWER = np.dtype([("row", "i8"), ("cost", "i8")])


@dataclass(frozen=True)
class SmoothingConfig:
    """Dirichlet priors ``t`` and ``b(v) = bigram_prior * c(v) ** growth``, which grows as new successors keep appearing."""

    bigram_prior: float = 10.0
    growth: float = 0.75
    trigram_prior: float = 16.0


@dataclass(frozen=True)
class LanguageModel:
    """A trigram model stored in a folder accessible to all executors."""

    folder: str
    shards: int
    smoothing: SmoothingConfig

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        folder: str | None = None,
        smoothing: SmoothingConfig = SmoothingConfig(),
    ) -> "LanguageModel":
        """Train on every row's ``text`` and save to a new folder, by default an application-scoped scratch folder.

        Null texts are treated as empty, and duplicate rows are counted each time. A model trained on no rows has an
        empty vocabulary and assigns probability 1 to every text.
        """
        return cls._fit(documents, F.lit(True), folder, smoothing)[0]

    @classmethod
    def train_and_score(
        cls,
        documents: DataFrame,
        training: Column,
        folder: str | None = None,
        smoothing: SmoothingConfig = SmoothingConfig(),
    ) -> DataFrame:
        """Train on the rows matching ``training`` and score all rows, tokenizing each text only once."""
        model, encoded, estimator = cls._fit(documents, training, folder, smoothing)
        return model._scores(encoded, estimator)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load the model saved by a completed ``train`` run."""
        model_dir = Folder(spark, folder)
        if not (metadata_json := model_dir.read_text("model.json")):
            raise FileNotFoundError(f"{folder} holds no complete language model")
        metadata = json.loads(metadata_json)
        return cls(
            model_dir.uri, metadata["shards"], SmoothingConfig(**metadata["smoothing"])
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Score each text in full, returning one row per input row even if ids are null or duplicated.

        Columns: ``doc_id``; ``n_tokens``; ``n_known``, the tokens seen in training; ``train_tokens``; ``base_score``,
        the unigram log10 probability; and ``score``, the trigram log10 probability. A null or empty text is scored
        as a single end token. Other input columns are ignored, and empty input produces empty output.
        """
        spark = documents.sparkSession
        vocabulary, frequent_bigrams = (
            spark.read.parquet(f"{self.folder}/{name}")
            for name in ("vocabulary", "busy_pairs")
        )
        counts = WordCounts.of(vocabulary)
        with releasing_shuffles(spark), materialized(
            token_blocks(documents, F.lit(False))
        ) as blocks:
            encoded = materialize(encode_blocks(blocks, vocabulary, counts))
        return self._scores(
            encoded,
            broadcast_with_code(
                spark, _Estimator.of(counts, frequent_bigrams, self.smoothing)
            ),
        )

    @classmethod
    def _fit(
        cls,
        documents: DataFrame,
        training: Column,
        folder: str | None,
        smoothing: SmoothingConfig,
    ) -> tuple["LanguageModel", DataFrame, Broadcast]:
        spark = documents.sparkSession
        model_dir = Folder(spark, folder) if folder else create_scratch_folder(spark)
        with releasing_shuffles(spark):
            with materialized(token_blocks(documents, training)) as blocks:
                vocabulary = materialize_to_parquet(
                    count_words(blocks), model_dir.child("vocabulary")
                )
                counts = WordCounts.of(vocabulary)
                encoded = materialize(encode_blocks(blocks, vocabulary, counts))
            frequent_bigrams = materialize_to_parquet(
                _frequent_bigrams(encoded, counts), model_dir.child("busy_pairs")
            )
            estimator = broadcast_with_code(
                spark, _Estimator.of(counts, frequent_bigrams, smoothing)
            )
            model = cls(
                model_dir.uri,
                bucket_count(spark, counts.tokens, _SHARD_TOKENS),
                smoothing,
            )
            model._write_shards(encoded, estimator)
        model_dir.write_text(
            "model.json",
            json.dumps({"shards": model.shards, "smoothing": asdict(smoothing)}),
        )
        return model, encoded, estimator

    def _shard_file(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard:08}.arrow"

    def _by_shard(
        self, estimator: Broadcast, payload_field: tuple[str, str]
    ) -> Exchange:
        record_dtype = np.dtype(
            [*((name, estimator.value.counts.id_type) for name in "wvu"), payload_field]
        )
        return Exchange(
            record_dtype,
            lambda trigrams: estimator.value.shard_hash(trigrams),
            self.shards,
        )

    def _write_shards(self, encoded: DataFrame, estimator: Broadcast) -> None:
        exchange = self._by_shard(estimator, ("count", "u4"))

        def emit_partial_counts(batches: Batches) -> Batches:
            for trigram_columns in _iter_training_trigrams(
                batches, exchange.dtype["w"]
            ):
                yield exchange.send(
                    build_records(exchange.dtype, *_count_trigrams(*trigram_columns))
                )

        def build_shards(batches: Batches) -> Batches:
            for shard, trigrams in exchange.receive(batches):
                estimator.value.trie(trigrams).save(self._shard_file(shard))
                yield pa.record_batch({"shard": [shard]})

        # Write a file for empty shards too, so that a missing file is always an error.
        all_shards = encoded.sparkSession.range(self.shards).select(
            "id", F.lit(pack(np.empty(0, exchange.dtype)))
        )
        exchange.deliver(
            encoded.mapInArrow(emit_partial_counts, PAYLOAD_SCHEMA), also=all_shards
        ).mapInArrow(build_shards, "shard long").count()

    def _scores(self, encoded: DataFrame, estimator: Broadcast) -> DataFrame:
        with releasing_shuffles(encoded.sparkSession):
            costs = materialize(self._costs(encoded, estimator))
        doc_stats = encoded.select(
            F.inline(F.arrays_zip("row", "doc_id", "n_tokens", "n_known", "base_score"))
        )
        return doc_stats.join(costs, "row").select(
            "doc_id",
            "n_tokens",
            "n_known",
            F.lit(estimator.value.counts.tokens).cast("long").alias("train_tokens"),
            "base_score",
            (-F.col("cost") / _STEPS_PER_DECADE).alias("score"),
        )

    def _costs(self, encoded: DataFrame, estimator: Broadcast) -> DataFrame:
        query_exchange = self._by_shard(estimator, ("row", "i8"))
        cost_exchange = Exchange(
            _ANSWER, lambda records: mix64(records["row"] >> 8), self.shards
        )

        def emit_queries(batches: Batches) -> Batches:
            for block in iter_rows(batches):
                row_ids = block["row"].flatten().to_numpy()
                for text_indices, *trigram_columns in _iter_trigrams(
                    block, query_exchange.dtype["w"]
                ):
                    yield query_exchange.send(
                        build_records(
                            query_exchange.dtype,
                            *trigram_columns,
                            row_ids[text_indices],
                        )
                    )

        def look_up_costs(batches: Batches) -> Batches:
            for shard, queries in query_exchange.receive(batches, whole=False):
                costs = estimator.value.costs(
                    Trie.open(self._shard_file(shard)), queries
                )
                row_starts = run_bounds(queries["row"])[:-1]
                yield cost_exchange.send(
                    build_records(
                        _ANSWER,
                        queries["row"][row_starts],
                        np.add.reduceat(costs, row_starts),
                    )
                )

        def sum_costs(batches: Batches) -> Batches:
            for _, partial_costs in cost_exchange.receive(batches):
                row_ids, inverse = np.unique(partial_costs["row"], return_inverse=True)
                yield pa.record_batch(
                    {
                        "row": row_ids,
                        "cost": np.bincount(inverse, partial_costs["cost"]).astype(
                            np.int64
                        ),
                    }
                )

        queries = query_exchange.deliver(
            encoded.mapInArrow(emit_queries, PAYLOAD_SCHEMA), whole=False
        )
        return cost_exchange.deliver(
            queries.mapInArrow(look_up_costs, PAYLOAD_SCHEMA)
        ).mapInArrow(sum_costs, "row long, cost long")


@dataclass(frozen=True)
class _Estimator:
    """Corpus-wide statistics, broadcast so that each task can build and query its own shard."""

    counts: WordCounts
    busy_hashes: np.ndarray
    busy_counts: np.ndarray
    smoothing: SmoothingConfig

    @classmethod
    def of(
        cls, counts: WordCounts, frequent_bigrams: DataFrame, smoothing: SmoothingConfig
    ) -> "_Estimator":
        v, w, bigram_counts = (
            column.to_numpy() for column in frequent_bigrams.toArrow().columns
        )
        # Append the maximum hash as a sentinel so that every binary search returns a valid index.
        hashes, order = np.unique(
            np.append(_hash_pair(v, w), ~np.uint64(0)), return_index=True
        )
        return cls(counts, hashes, np.append(bigram_counts, 0)[order], smoothing)

    def shard_hash(self, trigrams: np.ndarray) -> np.ndarray:
        hashes = _hash_pair(trigrams["v"], trigrams["w"])
        is_frequent = self._busy_count(hashes) > 0
        hashes[is_frequent] = _hash_pair(
            hashes[is_frequent], trigrams["u"][is_frequent]
        )
        return hashes

    def trie(self, trigrams: np.ndarray) -> Trie:
        root, words, unigram_inverse = distinct_children(
            np.zeros(len(trigrams), np.int64), trigrams["w"]
        )
        bigram_parents, v, bigram_inverse = distinct_children(
            unigram_inverse, trigrams["v"]
        )
        w = words[bigram_parents]
        has_full_context = trigrams["u"] != UNKNOWN_WORD_ID
        trigram_parents, u, trigram_inverse = distinct_children(
            bigram_inverse[has_full_context], trigrams["u"][has_full_context]
        )

        bigram_counts = np.maximum(
            np.bincount(bigram_inverse, trigrams["count"]),
            self._busy_count(_hash_pair(v, w)),
        )
        bigram_probs, backoff = self._pair_terms(v, w, bigram_counts)
        trigram_terms = (
            bigram_probs[trigram_parents]
            + np.bincount(trigram_inverse, trigrams["count"][has_full_context])
            / self.smoothing.trigram_prior
        )
        return Trie(
            [
                Level.of(
                    1,
                    root,
                    words,
                    _quantize_neg_log_probs(self.counts.probability(words)),
                ),
                Level.of(
                    len(words),
                    bigram_parents,
                    v,
                    _quantize_neg_log_probs(bigram_probs * backoff),
                ),
                Level.of(
                    len(v),
                    trigram_parents,
                    u,
                    _quantize_neg_log_probs(trigram_terms * backoff[trigram_parents]),
                ),
            ]
        )

    def costs(self, trie: Trie, trigrams: np.ndarray) -> np.ndarray:
        depths, costs = trie.deepest([trigrams[name] for name in "wvu"])
        v, w = (trigrams[name][depths < 2] for name in "vw")
        costs[depths < 2] = _quantize_neg_log_probs(
            np.multiply(*self._pair_terms(v, w, self._busy_count(_hash_pair(v, w))))
        )
        return costs

    def _busy_count(self, pairs: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.busy_hashes, pairs)
        return np.where(
            self.busy_hashes[indices] == pairs, self.busy_counts[indices], 0
        )

    def _pair_terms(
        self, v: np.ndarray, w: np.ndarray, together: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return P(w | v) and the backoff weight for the next token, given the bigram counts in ``together``."""
        context_counts = self.counts[v]
        smoothing = self.smoothing
        prior = (
            smoothing.bigram_prior * np.maximum(context_counts, 1) ** smoothing.growth
        )
        backoff = np.where(
            w == self.counts.end_id,
            1,
            smoothing.trigram_prior / (together + smoothing.trigram_prior),
        )
        return (together + prior * self.counts.probability(w)) / (
            context_counts + prior
        ), backoff


def _frequent_bigrams(encoded: DataFrame, counts: WordCounts) -> DataFrame:
    min_count = max(_BUSY_PAIR_COUNT, counts.tokens / _MOST_BUSY_PAIRS)
    # Both words of a frequent bigram occur at least min_count times, so they have low ids.
    max_word_id = counts.last_id_with(min_count)
    id_type = counts.id_type

    def count_bigrams(batches: Batches) -> Batches:
        for w, v, _ in _iter_training_trigrams(batches, id_type):
            is_candidate = np.maximum(v, w) <= max_word_id
            v, w, inverse = distinct_children(
                v[is_candidate].astype(np.int64), w[is_candidate]
            )
            yield pa.record_batch({"v": v, "w": w, "together": np.bincount(inverse)})

    grouped_bigrams = encoded.mapInArrow(
        count_bigrams, "v long, w long, together long"
    ).groupBy("v", "w")
    return grouped_bigrams.agg(F.sum("together").alias("together")).filter(
        F.col("together") >= min_count
    )


def _iter_trigrams(
    block: pa.RecordBatch, id_type: np.dtype
) -> Iterator[tuple[np.ndarray, ...]]:
    """Iterate over a block in chunks of (text index, *w*, *v*, *u*). A text's first token has only the end token as context."""
    w = unpack(block["ids"][0].as_py(), id_type)
    lengths = block["n_tokens"].flatten().to_numpy()
    # Every text ends with the end token, so one also precedes every text (the first by wrapping around).
    v, u = np.roll(w, 1), np.roll(w, 2)
    u[lengths_to_offsets(lengths)[:-1]] = UNKNOWN_WORD_ID
    text_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    return zip(
        *(
            np.array_split(column, len(w) // RECORDS_PER_BUCKET + 1)
            for column in (text_indices, w, v, u)
        )
    )


def _iter_training_trigrams(
    batches: Batches, id_type: np.dtype
) -> Iterator[list[np.ndarray]]:
    for block in iter_rows(batches):
        is_training = block["training"].flatten().to_numpy(zero_copy_only=False)
        for text_indices, *trigram_columns in _iter_trigrams(block, id_type):
            yield [words[is_training[text_indices]] for words in trigram_columns]


def _count_trigrams(
    w: np.ndarray, v: np.ndarray, u: np.ndarray
) -> tuple[np.ndarray, ...]:
    order = np.argsort(_hash_pair(_hash_pair(v, w), u))
    w, v, u = w[order], v[order], u[order]
    bounds = run_bounds(w, v, u)
    return *(words[bounds[:-1]] for words in (w, v, u)), np.diff(bounds)


def _hash_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return pair_hashes(first.astype(np.uint64), second.astype(np.uint64))


def _quantize_neg_log_probs(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(-_STEPS_PER_DECADE * np.log10(probabilities)).astype(np.int64)
