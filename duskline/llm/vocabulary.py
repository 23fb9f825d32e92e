"""Encode a corpus as word ids without broadcasting the vocabulary, which grows with the corpus.

Texts are tokenized in *blocks* of a few million tokens, each dictionary-encoded separately. Only the dictionaries
are aggregated and joined, so a word contributes at most one row per block regardless of its frequency.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duskline.llm.arrays import lengths_to_offsets
from duskline.llm.batches import list_array, iter_text_blocks
from duskline.llm.exchange import pack, unpack
from duskline.llm.expressions import doc_id, text_bytes
from duskline.llm.frames import broadcast_with_code
from duskline.llm.words import Words
from duskline.operators.ordering import add_row_numbers

UNKNOWN_WORD_ID = 0

# End-of-text token. It cannot collide with a word because words are never empty.
_END_TOKEN = b""
# Array columns with one element per text in the block.
_PER_TEXT_FIELDS = (
    "row array<long>, doc_id array<long>, n_tokens array<long>, training array<boolean>"
)
_BLOCK_SCHEMA = f"block long, {_PER_TEXT_FIELDS}, words array<binary>, counts array<long>, tokens binary"
_ENCODED_SCHEMA = (
    f"{_PER_TEXT_FIELDS}, n_known array<long>, base_score array<double>, ids binary"
)


def token_blocks(documents: DataFrame, is_training: Column) -> DataFrame:
    """Tokenize each text into lowercased words plus an end token, stored as indices into its block's ``words``.

    ``counts`` covers training documents only. ``row`` depends on the input partitioning and order, so materialize
    the result before using it more than once.
    """
    row_id = F.monotonically_increasing_id().alias("row")
    is_training = is_training.eqNullSafe(True).alias("training")
    texts = documents.select(row_id, is_training, doc_id(), text_bytes())
    return texts.mapInArrow(
        lambda batches: map(_tokenize, iter_text_blocks(batches)), _BLOCK_SCHEMA
    )


def _tokenize(block: list[pa.RecordBatch]) -> pa.RecordBatch:
    words = [pa.array([_END_TOKEN], pa.large_binary())]
    lengths = []
    for batch in block:
        batch_words = Words.split(batch["text"].to_pylist(), lower=True)
        words.append(batch_words.to_arrow())
        lengths.append(batch_words.counts)
    lengths = np.concatenate(lengths)
    encoded = pa.chunked_array(words).dictionary_encode().chunks
    indices = np.concatenate([chunk.indices.to_numpy() for chunk in encoded])
    tokens = np.insert(indices[1:], np.cumsum(lengths), indices[0])
    is_training = pa.concat_arrays([batch["training"] for batch in block])
    training_tokens = tokens[
        np.repeat(is_training.to_numpy(zero_copy_only=False), lengths + 1)
    ]
    dictionary = encoded[-1].dictionary.cast(pa.binary())
    # Release Arrow's pooled memory for later stages, which run in the same workers but allocate through NumPy.
    del words, encoded
    pa.default_memory_pool().release_unused()

    def to_list_row(values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays([0, len(values)], values)

    return pa.record_batch(
        {
            "block": block[0]["row"][:1],
            "row": to_list_row(pa.concat_arrays([batch["row"] for batch in block])),
            "doc_id": to_list_row(
                pa.concat_arrays([batch["doc_id"] for batch in block])
            ),
            "n_tokens": list_array([lengths + 1], np.int64),
            "training": to_list_row(is_training),
            "words": to_list_row(dictionary),
            "counts": list_array(
                [np.bincount(training_tokens, minlength=len(dictionary))], np.int64
            ),
            "tokens": pa.array([pack(tokens)]),
        }
    )


def count_words(blocks: DataFrame) -> DataFrame:
    """Build the vocabulary: ``word``, ``count`` and a 1-based ``word_id`` assigned by descending count."""
    entries = blocks.select(F.inline(F.arrays_zip("words", "counts"))).filter(
        "counts > 0"
    )
    totals = entries.groupBy(F.col("words").alias("word")).agg(
        F.sum("counts").alias("count")
    )
    return add_row_numbers(totals, [F.desc("count"), "word"], "word_id")


@dataclass(frozen=True)
class WordCounts:
    """Run-length encoded word counts: the run of ids starting at ``first_ids[i]`` has the count ``counts[i]``.

    A corpus of *N* tokens has fewer than sqrt(2 *N*) distinct counts, so this is small enough to broadcast.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    tokens: int
    words: int
    end_id: int

    @classmethod
    def of(cls, vocabulary: DataFrame) -> "WordCounts":
        """Build the run-length encoded counts from a vocabulary."""
        end_id = F.max(
            F.when(F.col("word") == _END_TOKEN, F.col("word_id")).otherwise(
                UNKNOWN_WORD_ID
            )
        )
        runs = vocabulary.groupBy("count").agg(
            F.min("word_id").alias("first_id"), F.count("*"), end_id
        )
        counts, first_ids, run_lengths, end_ids = (
            column.to_numpy() for column in runs.toArrow().sort_by("first_id").columns
        )
        totals = map(int, (counts @ run_lengths, run_lengths.sum(), end_ids.sum()))
        return cls(np.append(UNKNOWN_WORD_ID, first_ids), np.append(0, counts), *totals)

    @property
    def id_type(self) -> np.dtype:
        """The smallest signed integer dtype that can hold every word id."""
        return np.min_scalar_type(-self.words - 1)

    def __getitem__(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, "right") - 1]

    def probability(self, ids: np.ndarray) -> np.ndarray:
        """Return each word's add-one smoothed probability, treating all unknown words as one vocabulary entry."""
        return (self[ids] + 1) / (self.tokens + self.words + 1)

    def last_id_with(self, min_count: float) -> int:
        """Return the highest id of a word that occurs at least ``min_count`` times, or 0 if there is none."""
        return (
            int(
                self.first_ids[1:][self.counts[1:] < min_count].min(
                    initial=self.words + 1
                )
            )
            - 1
        )


def encode_blocks(
    blocks: DataFrame, vocabulary: DataFrame, counts: WordCounts
) -> DataFrame:
    """Encode each block's tokens as packed word ``ids``, adding per-text known token counts and unigram log10 scores."""
    broadcast_counts = broadcast_with_code(blocks.sparkSession, counts)
    entries = blocks.select(
        F.col("block").alias("of_block"), F.posexplode("words").alias("place", "word")
    )
    dictionaries = (
        entries.join(vocabulary, "word")
        .select("of_block", "place", "word_id")
        .groupBy("of_block")
    )

    def encode(block: pa.Table, dictionary: pa.Table) -> pa.Table:
        return pa.table(
            _encode(block.to_batches()[0], dictionary, broadcast_counts.value)
        )

    return (
        blocks.drop("words", "counts")
        .groupBy("block")
        .cogroup(dictionaries)
        .applyInArrow(encode, _ENCODED_SCHEMA)
    )


def _encode(
    block: pa.RecordBatch, dictionary: pa.Table, counts: WordCounts
) -> pa.RecordBatch:
    tokens = unpack(block["tokens"][0].as_py(), np.int32)
    ids = np.full(tokens.max() + 1, UNKNOWN_WORD_ID, counts.id_type)
    ids[dictionary["place"].to_numpy()] = dictionary["word_id"].to_numpy()
    starts = lengths_to_offsets(block["n_tokens"].flatten().to_numpy())[:-1]
    return pa.record_batch(
        {
            **{name: block[name] for name in ("row", "doc_id", "n_tokens", "training")},
            "n_known": list_array(
                [
                    np.add.reduceat(
                        (ids != UNKNOWN_WORD_ID)[tokens], starts, dtype=np.int64
                    )
                ],
                np.int64,
            ),
            "base_score": list_array(
                [np.add.reduceat(np.log10(counts.probability(ids))[tokens], starts)],
                np.float64,
            ),
            "ids": pa.array([pack(ids[tokens])]),
        }
    )
