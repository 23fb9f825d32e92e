"""Substring deduplication: use a suffix index to remove every long byte string that is repeated in a corpus.

The index finds anchors whose suffixes share a prefix. Each such anchor has a *phrase*, the span of text covered by its
windows. Phrases are grouped by prefix, and their windows are compared by 64-bit fingerprint. A skewed prefix with too
many phrases for one group is salted across several groups, whose distinct windows are then shuffled by fingerprint to
find cross-group duplicates.
"""

from contextlib import closing
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duskline.llm.arrays import (
    lengths_to_offsets,
    first_occurrences,
    merge_spans,
    mix64,
    sliding_uint64_view,
    chunk_by_weight,
    concat_ranges,
    run_bounds,
    window_hashes,
)
from duskline.llm.batches import (
    Batches,
    span_array,
    iter_text_slices,
    unnest,
    rebatch_by_key,
)
from duskline.llm.exchange import (
    RECORDS_PER_BUCKET,
    Exchange,
    bucket_count,
    concat_records,
    build_records,
)
from duskline.llm.expressions import SPANS_TYPE
from duskline.llm.frames import TEXT_KEY, keyed_texts, releasing_shuffles, with_items
from duskline.llm.suffix_index import SuffixSampling, SuffixIndex
from duskline.scratch import materialize, materialized

_WINDOW_DTYPE = np.dtype(
    [
        ("fingerprint", "u8"),
        ("doc_id", "i8"),
        ("variant", "i4"),
        ("start", "i4"),
        ("reported", "?"),
    ]
)
_SPAN_TYPE = "struct<doc_id: long, variant: int, start: int, end: int>"
_PHRASE_BATCH_SIZE = 1024
_PHRASE_BATCH_BYTES = 1 << 22


def remove_repeated_bytes(
    documents: DataFrame,
    sampling: SuffixSampling = SuffixSampling(),
    batches: int = 4,
    group_size: int = 2048,
) -> DataFrame:
    """Remove every byte covered by a window that also occurs elsewhere, within or across documents.

    Duplicates are detected on the original input, and all occurrences are removed. The corpus is indexed in ``batches``
    batches, and about ``group_size`` phrases are compared at a time; neither setting affects the result.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``removed`` (maximal half-open byte spans) and ``kept``
    (the remaining bytes, which may split a multi-byte character). Null text is treated as empty. Duplicate rows count
    as ordinary duplicates. Rows with a null ``doc_id`` are excluded from matching and left intact. Other columns are
    ignored.
    """
    texts = keyed_texts(documents)
    texts_with_id = texts.filter(F.col("doc_id").isNotNull())
    with releasing_shuffles(documents.sparkSession):
        seeds = _find_seeds(texts_with_id, sampling, batches, group_size)
        spans = _find_repeated_spans(texts_with_id, seeds, sampling)
    texts_with_spans = with_items(texts, spans, F.struct("start", "end"), "left")
    return texts_with_spans.mapInArrow(
        _remove_byte_spans,
        f"doc_id long, n_bytes long, removed {SPANS_TYPE}, kept binary",
    )


def _find_seeds(
    texts: DataFrame, sampling: SuffixSampling, batches: int, group_size: int
) -> DataFrame:
    """Find anchors with a repeated prefix, along with the number of ``salts`` needed for that prefix."""
    with closing(SuffixIndex(texts.sparkSession, sampling)) as index:
        batch_id = F.pmod(F.hash("doc_id"), F.lit(batches))
        prefix_counts = reduce(
            DataFrame.union,
            [index.add(texts.filter(batch_id == i)) for i in range(batches)],
        )
        prefixes = prefix_counts.groupBy("prefix").agg(
            F.ceil(F.max("occurrences") / group_size).cast("int").alias("salts")
        )
        return materialize(index.locate(prefixes).drop("prefix"))


def _find_repeated_spans(
    texts: DataFrame, seeds: DataFrame, sampling: SuffixSampling
) -> DataFrame:
    max_salted_windows = seeds.filter("salts > 1").count() * sampling.choices
    num_buckets = bucket_count(texts.sparkSession, max_salted_windows)
    exchange = Exchange(
        _WINDOW_DTYPE, lambda windows: windows["fingerprint"], num_buckets
    )

    def match_within_groups(batches: Batches) -> Batches:
        shuffle_buffer = []
        for phrases in rebatch_by_key(batches, ["group"], _PHRASE_BATCH_SIZE):
            duplicate_phrase_spans, distinct_phrases = _deduplicate_phrases(phrases)
            windows, is_salted = _extract_windows(distinct_phrases, sampling.window)
            first_indices = first_occurrences(windows["fingerprint"].copy())
            is_duplicate = np.bincount(first_indices)[first_indices] > 1
            spans = _windows_to_spans(
                windows.compress(is_duplicate & ~windows["reported"]), sampling.window
            )
            yield _build_result_batch(
                spans=pa.concat_batches([duplicate_phrase_spans, spans])
            )
            if is_salted.any():
                windows["reported"] |= is_duplicate
                shuffle_buffer.append(
                    windows.compress(
                        is_salted & (first_indices == np.arange(len(first_indices)))
                    )
                )
            if sum(map(len, shuffle_buffer)) >= RECORDS_PER_BUCKET:
                yield _build_result_batch(
                    parcels=exchange.send(concat_records(shuffle_buffer))
                )
                shuffle_buffer = []
        if shuffle_buffer:
            yield _build_result_batch(
                parcels=exchange.send(concat_records(shuffle_buffer))
            )

    def match_across_groups(batches: Batches) -> Batches:
        for _, windows in exchange.receive(batches):
            first_indices = first_occurrences(windows["fingerprint"])
            yield _windows_to_spans(
                windows.compress(
                    (np.bincount(first_indices)[first_indices] > 1)
                    & ~windows["reported"]
                ),
                sampling.window,
            )

    grouped_phrases = (
        _extract_phrases(texts, seeds, sampling)
        .repartition("group")
        .sortWithinPartitions("group")
    )
    group_results = grouped_phrases.mapInArrow(
        match_within_groups,
        f"span {_SPAN_TYPE}, onward struct<bucket: long, parcel: binary>",
    )
    with materialized(group_results) as group_results:
        shuffled_windows = exchange.deliver(
            group_results.filter("onward IS NOT NULL").select("onward.*")
        )
        within_group_spans = group_results.filter("span IS NOT NULL").select("span.*")
        return materialize(
            within_group_spans.union(
                shuffled_windows.mapInArrow(match_across_groups, _SPAN_TYPE)
            )
        )


def _extract_phrases(
    texts: DataFrame, seeds: DataFrame, sampling: SuffixSampling
) -> DataFrame:
    """Extract each seed's phrase and assign it to a comparison ``group``."""

    def slice_phrases(batches: Batches) -> Batches:
        for batch in iter_text_slices(batches):
            anchors = sampling.anchors(batch["text"].to_pylist())
            bounds, (offsets, salts) = unnest(batch["items"])
            positions, unique_indices = np.unique(
                np.repeat(anchors.origins[:-1], np.diff(bounds)) + offsets,
                return_index=True,
            )
            anchor_indices = np.searchsorted(anchors.position, positions)
            text_indices, starts = (
                anchors.text[anchor_indices],
                anchors.first_window[anchor_indices],
            )
            ends = starts + anchors.windows[anchor_indices] + sampling.window - 1
            for chunk in chunk_by_weight(ends - starts, _PHRASE_BATCH_BYTES):
                phrases = [
                    anchors.data[start:end]
                    for start, end in zip(starts[chunk].tolist(), ends[chunk].tolist())
                ]
                yield pa.record_batch(
                    {
                        "prefix": sampling.prefixes(anchors.data, positions[chunk]),
                        "salts": salts[unique_indices[chunk]],
                        "doc_id": batch["doc_id"].take(text_indices[chunk]),
                        "variant": batch["variant"].take(text_indices[chunk]),
                        "start": (
                            starts[chunk] - anchors.origins[text_indices[chunk]]
                        ).astype(np.int32),
                        "phrase": pa.array(phrases, pa.binary()),
                    }
                )

    texts_with_seeds = with_items(texts, seeds, F.struct("offset", "salts"), "inner")
    phrases = texts_with_seeds.mapInArrow(
        slice_phrases,
        "prefix binary, salts int, doc_id long, variant int, start int, phrase binary",
    )
    group_key = F.xxhash64("prefix", F.pmod(F.hash("doc_id", "start"), F.col("salts")))
    return phrases.select(
        group_key.alias("group"),
        (F.col("salts") > 1).alias("salted"),
        *TEXT_KEY,
        "start",
        "phrase",
    )


def _deduplicate_phrases(
    phrases: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the spans of exact duplicate phrases, and the distinct phrases flagged as ``reported`` if duplicated."""
    first_indices = first_occurrences(
        phrases["phrase"].dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.bincount(first_indices)[first_indices] > 1
    ends = pc.add(phrases["start"], pc.binary_length(phrases["phrase"]))
    spans = (
        phrases.select([*TEXT_KEY, "start"])
        .append_column("end", ends)
        .filter(is_duplicate)
    )
    return spans, phrases.append_column("reported", pa.array(is_duplicate)).filter(
        first_indices == np.arange(len(first_indices))
    )


def _extract_windows(
    phrases: pa.RecordBatch, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a fingerprinted record for each window in the phrases, and a mask of the windows with a salted prefix."""
    lengths = pc.binary_length(phrases["phrase"]).to_numpy()
    window_counts = lengths - window_size + 1
    data = b"".join(phrases["phrase"].to_pylist())
    fingerprints = window_hashes(
        mix64(sliding_uint64_view(data)), window_size, covered=8
    )[concat_ranges(lengths_to_offsets(lengths)[:-1], window_counts)]
    *key_columns, is_reported, is_salted = (
        np.repeat(phrases[name].to_numpy(zero_copy_only=False), window_counts)
        for name in (*TEXT_KEY, "reported", "salted")
    )
    return (
        build_records(
            _WINDOW_DTYPE,
            fingerprints,
            *key_columns,
            concat_ranges(phrases["start"].to_numpy(), window_counts),
            is_reported,
        ),
        is_salted,
    )


def _windows_to_spans(windows: np.ndarray, window_size: int) -> pa.RecordBatch:
    """Merge each run of consecutive windows into a single span."""
    bounds = run_bounds(
        windows["doc_id"],
        windows["variant"],
        windows["start"] - np.arange(len(windows)),
    )
    first_windows = windows.take(bounds[:-1])
    ends = windows["start"][bounds[1:] - 1] + np.int32(window_size)
    return pa.record_batch(
        {
            **{name: first_windows[name].copy() for name in (*TEXT_KEY, "start")},
            "end": ends,
        }
    )


def _build_result_batch(
    spans: pa.RecordBatch | None = None, parcels: pa.RecordBatch | None = None
) -> pa.RecordBatch:
    """Build a batch in which each row holds either a span or a shuffle payload of serialized windows."""
    if spans is None:
        nulls = pa.nulls(
            len(parcels),
            pa.struct(_windows_to_spans(np.empty(0, _WINDOW_DTYPE), 0).schema),
        )
        return pa.record_batch({"span": nulls, "onward": parcels.to_struct_array()})
    nulls = pa.nulls(
        len(spans), pa.struct({"bucket": pa.int64(), "parcel": pa.binary()})
    )
    return pa.record_batch({"span": spans.to_struct_array(), "onward": nulls})


def _remove_byte_spans(batches: Batches) -> Batches:
    for batch in iter_text_slices(batches):
        bounds, (starts, ends) = unnest(batch["items"])
        removed_spans = [
            merge_spans(starts[lo:hi], ends[lo:hi])
            for lo, hi in zip(bounds, bounds[1:])
        ]
        deduplicated_texts = [
            b"".join(
                text[start:end]
                for start, end in zip([0, *span_ends], [*span_starts, len(text)])
            )
            for text, (span_starts, span_ends) in zip(
                batch["text"].to_pylist(), removed_spans
            )
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "removed": span_array(removed_spans),
                "kept": pa.array(deduplicated_texts, pa.binary()),
            }
        )
