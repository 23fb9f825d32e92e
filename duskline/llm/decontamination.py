"""Detect passages from benchmark questions and answers in a corpus using an Aho-Corasick automaton.

Both sides are normalized to words (runs of letters, digits and non-ASCII characters) separated by single spaces,
with A-Z lowercased. The automaton holds every n-gram of every benchmark item, so each text is scanned once
regardless of the number of items, and the corpus is never shuffled.
"""

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duskline.llm.arrays import lengths_to_offsets, merge_spans
from duskline.llm.batches import iter_text_slices
from duskline.llm.expressions import (
    SPANS_TYPE,
    ascii_lower,
    doc_id,
    extract_matches,
    merged_spans,
    text_bytes,
    text_or_empty,
)
from duskline.llm.words import ALPHANUMERIC, Words

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_MATCH_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "items": pa.list_(pa.string()),
        "hits": _SPANS_ARROW_TYPE,
        "spans": _SPANS_ARROW_TYPE,
    }
)
_MATCH_SCHEMA = f"struct<n_words: long, items: array<string>, hits: {SPANS_TYPE}, spans: {SPANS_TYPE}>"


class Decontaminator:
    """Matches documents against n-grams of ``window`` words from benchmark items (``item_id``, ``text``).

    A shorter item yields a single n-gram, and an item with no words or null text yields none. Items with a null id
    produce hits but are not listed in ``item_ids``. The n-grams are sized before broadcasting: above ``max_bytes``,
    they are sharded across several automata, which scan in separate tasks.
    """

    def __init__(
        self, benchmark: DataFrame, window: int = 10, max_bytes: int = 4 << 20
    ):
        words = extract_matches(ascii_lower(text_or_empty()), _WORD_PATTERN).alias(
            "words"
        )
        items = benchmark.select(F.col("item_id").cast("string"), words).filter(
            F.size("words") > 0
        )
        starts = items.withColumn(
            "first",
            F.expr(f"explode(sequence(1, greatest(size(words) - {window} + 1, 1)))"),
        )
        passage = (
            F.array_join(F.slice("words", F.col("first"), window), " ")
            .cast("binary")
            .alias("passage")
        )
        ngrams = starts.groupBy(passage).agg(F.collect_set("item_id").alias("items"))
        row_bytes = F.length("passage") + F.octet_length(F.array_join("items", " "))
        num_shards = math.ceil(
            (ngrams.agg(F.sum(row_bytes)).first()[0] or 1) / max_bytes
        )
        shard = F.pmod(F.xxhash64("passage"), F.lit(num_shards))
        self._scans = [
            _scan(ngrams.filter(shard == shard_id)) for shard_id in range(num_shards)
        ]

    def find(self, documents: DataFrame) -> DataFrame:
        """Report benchmark matches with one row per input row, even for null or duplicate ids.

        Columns: ``doc_id``; ``n_words`` (0 for null text); ``n_hit``, the number of words covered by matches;
        ``item_ids``, sorted as strings; and ``spans``, the matched half-open code-point ranges of the original text.
        Other input columns are ignored.
        """
        first_scan, *other_scans = self._scans
        matches = documents.select(doc_id(), _text_key(), first_scan.alias("found"))
        for scan in other_scans:
            hits = (
                documents.select(_text_key(), scan.alias("more"))
                .filter(F.size("more.hits") > 0)
                .distinct()
            )
            matches = matches.join(hits, "key", "left").select(
                "doc_id", "key", _merge_matches("found", "more")
            )
        n_hit = F.aggregate(
            "found.hits",
            F.lit(0).cast("long"),
            lambda acc, hit: acc + hit["end"] - hit["start"],
        )
        item_ids = F.array_sort("found.items").alias("item_ids")
        return matches.select(
            "doc_id", "found.n_words", n_hit.alias("n_hit"), item_ids, "found.spans"
        )

    def drop_contaminated(self, documents: DataFrame) -> DataFrame:
        """Drop rows whose text contains a benchmark n-gram, preserving all columns. Null and empty texts are kept."""
        first_scan, *other_scans = self._scans
        clean = documents.filter(F.size(first_scan["hits"]) == 0).select(
            _text_key(), F.struct("*").alias("row")
        )
        for scan in other_scans:
            clean = clean.join(
                documents.filter(F.size(scan["hits"]) > 0).select(_text_key()),
                "key",
                "left_anti",
            )
        return clean.select("row.*")


def _text_key() -> Column:
    return F.sha2(text_bytes(), 256).alias("key")


def _merge_matches(left: str, right: str) -> Column:
    merged = F.struct(
        F.col(f"{left}.n_words"),
        F.array_union(f"{left}.items", f"{right}.items").alias("items"),
        *(
            merged_spans(F.concat(f"{left}.{name}", f"{right}.{name}")).alias(name)
            for name in ("hits", "spans")
        ),
    )
    return F.when(F.col(right).isNull(), F.col(left)).otherwise(merged).alias(left)


def _scan(ngrams: DataFrame) -> Column:
    """Broadcast the n-grams and return an expression that finds their matches in the ``text`` column."""
    patterns = ngrams.sparkSession.sparkContext.broadcast(
        [(bytes(passage), ids) for passage, ids in ngrams.collect()]
    )

    @F.arrow_udf(_MATCH_SCHEMA)
    def scan_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for passage, item_ids in patterns.value:
            automaton.add_word(
                f" {passage.decode('latin-1')} ", (passage.count(b" ") + 1, item_ids)
            )
        automaton.make_automaton()
        for texts in batches:
            slices = iter_text_slices([pa.record_batch({"text": texts})])
            results = [
                result
                for batch in slices
                for result in _find_matches(batch["text"].to_pylist(), automaton)
            ]
            yield pa.array(results, _MATCH_ARROW_TYPE)

    return scan_texts(text_bytes())


def _find_matches(
    texts: list[bytes], automaton: ahocorasick.Automaton
) -> Iterator[tuple]:
    words = Words.split(texts, ALPHANUMERIC, lower=True)
    normalized, space_offsets = words.spaced()
    for text, origin, first, end in zip(
        texts, words.origins, words.bounds, words.bounds[1:]
    ):
        normalized_text = normalized[
            space_offsets[first] : space_offsets[end] + 1
        ].decode("latin-1")
        matches = list(automaton.iter(normalized_text)) if len(automaton) else []
        if not matches:
            yield end - first, [], [], []
            continue
        ends = np.searchsorted(
            space_offsets,
            [space_offsets[first] + last_space for last_space, _ in matches],
        )
        starts = ends - [length for _, (length, _) in matches]
        item_ids = set().union(*(ids for _, (_, ids) in matches))
        code_points = lengths_to_offsets(np.frombuffer(text, np.uint8) >> 6 != 0b10)
        spans = merge_spans(
            code_points[words.starts[starts] - origin],
            code_points[words.ends[ends - 1] - origin],
        )
        yield end - first, list(item_ids), list(
            zip(*merge_spans(starts - first, ends - first))
        ), list(zip(*spans))
