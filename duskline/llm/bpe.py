"""Byte-level BPE encoding and decoding, with long texts encoded in chunks and combined by a tree merge.

A long text is split into chunks at arbitrary positions, even inside a word, and the chunks are encoded by separate
tasks. Adjacent chunks are then merged up a binary tree. Each merge re-encodes a window around the chunk boundary,
doubling it until it shares a token with each side at a safe distance from every split point.

Splicing at those tokens is exact. The pre-tokenizer uses only a few characters of context, and a token sequence is
the BPE encoding of its bytes if and only if every adjacent pair is, which already holds for the spliced pairs.
"""

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duskline.llm.arrays import lengths_to_offsets
from duskline.llm.batches import Batches, list_array, iter_text_slices
from duskline.llm.expressions import doc_id, extract_matches, text_or_empty
from duskline.llm.frames import broadcast_with_code

# Byte-level pre-tokenizer regex. Whitespace is matched in atomic groups to support runs of any length.
_PRETOKENIZE_PATTERN = r"'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|(?>(?>(?:\s(?=\s)){1,4096})+)|\s"
# Maximum distance in bytes from a chunk boundary at which the regex may split differently than on the full text.
_PATTERN_REACH = 32
_INITIAL_WINDOW_SIZE = 64


@dataclass(frozen=True)
class Vocabulary:
    """A BPE encoder with per-token metadata: byte length and whether the token starts mid-character."""

    encoding: tiktoken.Encoding
    lengths: np.ndarray
    mid_character: np.ndarray
    margin: int

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a plain byte-level BPE vocabulary from a ``tokenizers`` JSON file."""
        config = json.loads(Path(path).read_text("utf-8"))
        _validate_tokenizer_config(config)
        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        # The file stores printable bytes as themselves and maps the rest to code points starting at 256.
        unprintable = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        byte_decoder = dict(enumerate(unprintable, 256))
        vocab = config["model"]["vocab"]
        ranks = {
            text.translate(byte_decoder).encode("latin-1"): vocab[text]
            for text in vocab.keys() - special
        }
        tokens = {rank: token for token, rank in ranks.items()} | {
            id_: text.encode() for text, id_ in special.items()
        }
        tokens = [tokens.get(id_, b"?") for id_ in range(max(tokens) + 1)]
        return cls(
            tiktoken.Encoding(
                Path(path).name,
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=ranks,
                special_tokens=special,
            ),
            np.array([len(token) for token in tokens]),
            np.array([token[0] >> 6 == 0b10 for token in tokens]),
            _PATTERN_REACH + max((len(text.encode()) for text in special), default=0),
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode a text to token ids without chunking."""
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype(
            np.int32
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, replacing invalid UTF-8 with U+FFFD."""
        return self.encoding.decode(ids.tolist())

    def concatenate(self, chunks: list[np.ndarray]) -> np.ndarray:
        """Merge the token ids of consecutive chunks into the encoding of the full text."""
        if len(chunks) == 1:
            return chunks[0]
        mid = len(chunks) // 2
        return self._join(
            self.concatenate(chunks[:mid]), self.concatenate(chunks[mid:])
        )

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        window_size = _INITIAL_WINDOW_SIZE
        while True:
            start = max(len(left) - window_size, 0)
            end = min(window_size, len(right))
            while start > 0 and self.mid_character[left[start]]:
                start -= 1
            while end < len(right) and self.mid_character[right[end]]:
                end += 1
            window = self.encode(
                self.decode(np.concatenate([left[start:], right[:end]]))
            )
            head = self._agreement(left[start:], window) if start > 0 else (0, 0)
            tail = (
                self._agreement(right[:end][::-1], window[::-1])
                if end < len(right)
                else (0, 0)
            )
            if head and tail:
                middle = window[head[1] : len(window) - tail[1]]
                return np.concatenate(
                    [left[: start + head[0]], middle, right[end - tail[0] :]]
                )
            window_size *= 2

    def _agreement(self, a: np.ndarray, b: np.ndarray) -> tuple[int, int] | None:
        """Return the indices of the first token outside the margins that two encodings share at the same byte offset.

        Both encodings must start at the same byte. Returns None if there is no such token.
        """
        a_offsets = lengths_to_offsets(self.lengths[a])
        b_offsets = lengths_to_offsets(self.lengths[b])
        _, i, j = np.intersect1d(
            a_offsets[:-1], b_offsets[:-1], assume_unique=True, return_indices=True
        )
        is_safe = (
            (a[i] == b[j])
            & (a_offsets[i] >= self.margin)
            & (a_offsets[i + 1] <= a_offsets[-1] - self.margin)
        )
        return (i[is_safe][0], j[is_safe][0]) if is_safe.any() else None


class Tokenizer:
    """A tokenizer matching the ``tokenizers`` library's output. Executors do not need access to the tokenizer file."""

    def __init__(self, spark: SparkSession, path: str):
        self._vocabulary = broadcast_with_code(spark, Vocabulary.read(path))

    def encode(self, documents: DataFrame, chunk_size: int = 16_384) -> DataFrame:
        """Tokenize each full text, returning ``doc_id`` and ``ids`` per input row, even for null or duplicate doc ids.

        Null or empty text yields no tokens. Special tokens are recognized in the text but never added.
        Other columns are ignored. Only texts longer than ``chunk_size`` bytes are chunked and shuffled.
        """
        vocab = self._vocabulary

        def encode_batches(batches: Batches) -> Batches:
            for batch in iter_text_slices(batches):
                ids = list_array(
                    [vocab.value.encode(text) for text in batch["text"].to_pylist()],
                    np.int32,
                )
                yield batch.drop_columns("text").append_column("ids", ids)

        def encode_texts(texts: DataFrame) -> DataFrame:
            return texts.mapInArrow(
                encode_batches, f"{texts.drop('text').schema.toDDL()}, ids array<int>"
            )

        @F.arrow_udf("array<int>")
        def merge_chunks(chunk_lists: pa.Array) -> pa.Array:
            texts = (
                [chunk.values.to_numpy() for chunk in text.values]
                for text in chunk_lists
            )
            return list_array(
                [vocab.value.concatenate(parts) for parts in texts], np.int32
            )

        texts = documents.select(
            doc_id(), F.make_valid_utf8(text_or_empty()).alias("text")
        )
        is_long = F.octet_length("text") > chunk_size
        chunk_cols = F.posexplode(
            extract_matches(F.col("text"), f"(?s).{{1,{chunk_size}}}+")
        ).alias("place", "text")
        chunks = (
            texts.filter(is_long)
            .withColumn("digest", F.md5("text"))
            .select("doc_id", "digest", chunk_cols)
        )
        # The shuffle that counts duplicate rows also distributes each text's chunks across partitions.
        chunks = encode_texts(
            chunks.groupBy(*chunks.columns).agg(
                F.count("*").cast("int").alias("copies")
            )
        )
        sorted_chunks = F.sort_array(F.collect_list(F.struct("place", "ids")))["ids"]
        grouped = chunks.groupBy("doc_id", "digest", "copies").agg(
            sorted_chunks.alias("leaves")
        )
        merged = grouped.select("doc_id", merge_chunks("leaves").alias("ids"), "copies")
        encoded_long_texts = merged.select(
            "doc_id", F.explode(F.array_repeat("ids", F.col("copies")))
        )
        return encode_texts(texts.filter(~is_long)).union(encoded_long_texts)

    def decode(self, ids: Column | str) -> Column:
        """Decode a column of token id arrays to text, including special tokens. Null arrays decode to null."""
        vocab = self._vocabulary

        @F.arrow_udf("string")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            texts = (
                vocab.value.decode(row.values.to_numpy()) if row.is_valid else None
                for row in id_lists
            )
            return pa.array(texts, pa.string())

        return decode_ids(ids)


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model.get("merges", [])
    ]
    merged_ids = [model["vocab"].get(first + second, -1) for first, second in merges]
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
        or merged_ids != sorted(merged_ids)
    ):
        raise ValueError(
            "Only plain byte-level BPE, with ids in the order of the merges, is supported"
        )
