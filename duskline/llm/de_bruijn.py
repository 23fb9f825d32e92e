"""Cross-document passage deduplication using a compacted De Bruijn graph of the corpus.

Each *k*-gram of words is an edge, so a document is a walk through the graph. An edge is identified by its *source*,
the position of its first occurrence in the document with the smallest id.

1. Edges are shuffled by hash, and each later occurrence is linked to its source. Consecutive occurrences with
   consecutive sources form a *walk* over repeated edges.
2. The graph branches wherever a walk starts or ends. The source ranges between these junctions are the
   nonbranching repeated paths, or *unitigs*. A join decomposes each walk into a sequence of unitigs.
3. Each unitig's words are read once at its source position. An occurrence is accepted only if the words at its
   own position have the same digest, which is independent of the edge hashes.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duskline.llm.arrays import (
    first_occurrences,
    merge_spans,
    mix64,
    pair_hashes,
    run_bounds,
    window_hashes,
)
from duskline.llm.batches import Batches, span_array, iter_text_slices, unnest
from duskline.llm.exchange import (
    PAYLOAD_SCHEMA,
    Exchange,
    bucket_count,
    rebatch_records,
    concat_records,
    build_records,
)
from duskline.llm.expressions import SPANS_TYPE
from duskline.llm.frames import TEXT_KEY, keyed_texts, releasing_shuffles, with_items
from duskline.llm.words import Words
from duskline.operators.joins import join_lookup
from duskline.scratch import materialize, materialized

_POSITION_DTYPE = np.dtype([("doc_id", "i8"), ("variant", "i4"), ("offset", "i4")])
_OCCURRENCE_DTYPE = np.dtype(
    [
        ("at", _POSITION_DTYPE),
        ("knows", "u1"),
        ("edge", "u8"),
        ("other", _POSITION_DTYPE),
    ]
)
# Record types for the "knows" field: an edge hash, a link to a task-local occurrence, or a link to the edge's source.
_EDGE, _NEIGHBOUR, _SOURCE_PLACE = range(3)

_SOURCE_KEY = ["source_id", "source_variant"]
_UNITIG_COLUMNS = [*_SOURCE_KEY, "source_offset", "edges"]
_WALK_COLUMNS = [*TEXT_KEY, "offset", *_UNITIG_COLUMNS]
_WALK_SCHEMA = "doc_id long, variant int, offset int, source_id long, source_variant int, source_offset int, edges int"
# Range join bin size, in edges. Sources are binned so that a walk is joined only to nearby unitigs.
_STRETCH = 128
_BYTES_PER_WORD = 6


def remove_repeated_passages(documents: DataFrame, k: int = 13) -> DataFrame:
    """Remove every word covered by a ``k``-gram that also occurs in a document with a smaller ``doc_id``.

    Words are whitespace-delimited and compared exactly, and k-grams are matched before any removal. Returns one row
    per input row: ``doc_id``, ``n_words``, ``removed`` (maximal half-open spans of word positions) and ``kept_text``
    (the remaining words, joined by single spaces). Null text has no words. Rows sharing an id are not deduplicated
    against each other. Rows with a null id are excluded from matching and keep all words. Other columns are ignored.
    """
    texts = keyed_texts(documents)
    texts_with_id = texts.filter(F.col("doc_id").isNotNull())
    with releasing_shuffles(documents.sparkSession):
        with materialized(find_repeated_walks(texts_with_id, k)) as walks, materialized(
            compact(walks)
        ) as occurrences:
            spans = verify_occurrences(texts_with_id, occurrences, k)
    with_spans = with_items(texts, spans, F.struct("start", "end"), "left")
    result = with_spans.mapInArrow(
        _remove_word_spans,
        f"doc_id long, n_words long, removed {SPANS_TYPE}, kept_text binary",
    )
    return result.withColumn("kept_text", F.col("kept_text").cast("string"))


def find_repeated_walks(texts: DataFrame, k: int) -> DataFrame:
    """Find walks in keyed texts that repeat edges of earlier documents, with their position, source and length.

    Edges are deduplicated map-side, so even a passage shared by a third of the corpus causes no skew. A task
    shuffles one occurrence by edge hash and links the duplicates to that occurrence.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    exchange = Exchange(
        _OCCURRENCE_DTYPE,
        _shuffle_hash,
        bucket_count(texts.sparkSession, total_bytes // _BYTES_PER_WORD),
    )

    def emit_edges(batches: Batches) -> Batches:
        for records in rebatch_records(
            _extract_edges(batch, k) for batch in iter_text_slices(batches)
        ):
            yield exchange.send(_link_neighbours(records))

    def resolve_sources(batches: Batches) -> Batches:
        return (
            exchange.send(_link_sources(records))
            for _, records in exchange.receive(batches)
        )

    def emit_walks(batches: Batches) -> Batches:
        return (_build_walks(records) for _, records in exchange.receive(batches))

    # Sort by id so that the first occurrence a task sees is its candidate for the source.
    edges = texts.sortWithinPartitions(*TEXT_KEY).mapInArrow(emit_edges, PAYLOAD_SCHEMA)
    links = exchange.deliver(edges).mapInArrow(resolve_sources, PAYLOAD_SCHEMA)
    return exchange.deliver(links).mapInArrow(emit_walks, _WALK_SCHEMA)


def compact(walks: DataFrame) -> DataFrame:
    """Split walks at every junction, returning one row per unitig occurrence with the same columns."""
    start = F.col("source_offset")
    end = F.col("source_offset") + F.col("edges")
    bin_start = F.explode(
        F.sequence(start - start % _STRETCH, end - 1, F.lit(_STRETCH))
    )
    segments = walks.withColumn("stretch", bin_start).select(
        *TEXT_KEY,
        *_SOURCE_KEY,
        "stretch",
        (F.col("offset") - start).alias("shift"),
        F.greatest(start, "stretch").alias("enters"),
        F.least(end, F.col("stretch") + _STRETCH).alias("leaves"),
    )
    junctions = segments.select(
        *_SOURCE_KEY,
        "stretch",
        F.explode(F.array("enters", "leaves")).alias("source_offset"),
    )
    next_junction = F.lead(start).over(
        Window.partitionBy(*_SOURCE_KEY, "stretch").orderBy(start)
    )
    unitigs = junctions.distinct().withColumn("edges", next_junction - start)
    matched = join_lookup(segments, unitigs, [*_SOURCE_KEY, "stretch"]).filter(
        "source_offset BETWEEN enters AND leaves - 1"
    )
    return matched.select(
        *TEXT_KEY, (start + F.col("shift")).alias("offset"), *_UNITIG_COLUMNS
    )


def verify_occurrences(texts: DataFrame, occurrences: DataFrame, k: int) -> DataFrame:
    """Return the half-open word spans of occurrences whose digest matches that of their unitig's source."""

    def compute_digests(batches: Batches) -> Batches:
        for batch in iter_text_slices(batches):
            words = Words.split(batch["text"].to_pylist())
            normalized, space_offsets = words.spaced()
            bounds, (offsets, *_, edge_counts) = unnest(batch["items"])
            text_idx = np.repeat(np.arange(len(batch)), np.diff(bounds))
            first_word = words.bounds[text_idx] + offsets
            ranges = zip(
                space_offsets[first_word].tolist(),
                space_offsets[first_word + edge_counts + k - 1].tolist(),
            )
            digests = np.array(
                [
                    xxhash.xxh3_64_intdigest(normalized[start:end])
                    for start, end in ranges
                ],
                np.uint64,
            )
            columns = [
                *batch.select(TEXT_KEY).take(text_idx).columns,
                *batch["items"].flatten().flatten(),
            ]
            yield pa.record_batch(
                [*columns, digests.view(np.int64)], [*_WALK_COLUMNS, "digest"]
            )

    unitigs = occurrences.select(*_UNITIG_COLUMNS).distinct()
    positions = occurrences.union(
        unitigs.select(*_SOURCE_KEY, "source_offset", *_UNITIG_COLUMNS)
    )
    with_positions = with_items(
        texts, positions, F.struct("offset", *_UNITIG_COLUMNS), "inner"
    )
    with materialized(
        with_positions.mapInArrow(compute_digests, f"{_WALK_SCHEMA}, digest long")
    ) as hashed:
        join_keys = [*_UNITIG_COLUMNS, "digest"]
        sources = hashed.filter("doc_id = source_id").select(join_keys)
        verified = hashed.filter("doc_id > source_id").join(
            sources, join_keys, "left_semi"
        )
        return materialize(
            verified.selectExpr(
                *TEXT_KEY, "offset AS start", f"offset + edges + {k - 1} AS end"
            )
        )


def _extract_edges(batch: pa.RecordBatch, k: int) -> np.ndarray:
    words = Words.split(batch["text"].to_pylist())
    text_idx, first_word = words.windows(k)
    edges = np.zeros(len(text_idx), _OCCURRENCE_DTYPE)
    edges["edge"] = window_hashes(words.hashes(), k)[first_word]
    edges["at"]["offset"] = first_word - words.bounds[text_idx]
    for name in TEXT_KEY:
        edges["at"][name] = batch[name].to_numpy()[text_idx]
    return edges


def _build_link_records(
    found: np.ndarray, targets: np.ndarray, record_type: int
) -> np.ndarray:
    return build_records(_OCCURRENCE_DTYPE, found["at"], record_type, 0, targets["at"])


def _link_neighbours(found: np.ndarray) -> np.ndarray:
    first_idx = first_occurrences(found["edge"].copy())
    is_duplicate = first_idx != np.arange(len(found))
    links = _build_link_records(
        found.compress(is_duplicate), found.take(first_idx[is_duplicate]), _NEIGHBOUR
    )
    return concat_records([found.compress(~is_duplicate), links])


def _link_sources(found: np.ndarray) -> np.ndarray:
    edges = found.compress(found["knows"] == _EDGE)
    edges = edges.take(np.argsort(edges["at"]["doc_id"], kind="stable"))
    first_idx = first_occurrences(edges["edge"].copy())
    in_later_doc = edges["at"]["doc_id"] > edges["at"]["doc_id"][first_idx]
    links = _build_link_records(
        edges.compress(in_later_doc), edges.take(first_idx[in_later_doc]), _SOURCE_PLACE
    )
    return concat_records([links, found.compress(found["knows"] == _NEIGHBOUR)])


def _shuffle_hash(found: np.ndarray) -> np.ndarray:
    """Partition edges by hash and links by document, colocating each source link with the neighbour links to it."""
    doc_ids = np.where(
        found["knows"] == _NEIGHBOUR, found["other"]["doc_id"], found["at"]["doc_id"]
    )
    return np.where(found["knows"] == _EDGE, found["edge"], mix64(doc_ids))


def _encode_positions(positions: np.ndarray) -> np.ndarray:
    """Encode each position as an integer key. Consecutive positions in a text get consecutive keys."""
    return pair_hashes(
        mix64(positions["doc_id"]), positions["variant"].astype(np.uint64)
    ) + positions["offset"].astype(np.uint64)


def _build_walks(found: np.ndarray) -> pa.RecordBatch:
    direct, indirect = (
        found.compress(found["knows"] == record_type)
        for record_type in (_SOURCE_PLACE, _NEIGHBOUR)
    )
    lookup_keys = np.concatenate(
        [_encode_positions(direct["at"]), _encode_positions(indirect["other"])]
    )
    # A neighbour with no source link is itself the source, and the first link to it already holds that position.
    found = concat_records([direct, indirect])
    positions, sources = found["at"].copy(), found["other"].take(
        first_occurrences(lookup_keys)
    )
    in_later_doc = positions["doc_id"] > sources["doc_id"]
    position_keys, order = np.unique(
        _encode_positions(positions.compress(in_later_doc)), return_index=True
    )
    positions, sources = positions.compress(in_later_doc).take(order), sources.compress(
        in_later_doc
    ).take(order)
    row_numbers = np.arange(len(positions), dtype=np.uint64)
    bounds = run_bounds(
        position_keys - row_numbers, _encode_positions(sources) - row_numbers
    )
    columns = [
        records[name][bounds[:-1]]
        for records in (positions, sources)
        for name in _POSITION_DTYPE.names
    ]
    return pa.record_batch([*columns, np.diff(bounds).astype(np.int32)], _WALK_COLUMNS)


def _remove_word_spans(batches: Batches) -> Batches:
    for batch in iter_text_slices(batches):
        words = Words.split(batch["text"].to_pylist())
        normalized, space_offsets = words.spaced()
        bounds, (starts, ends) = unnest(batch["items"])
        removed_spans = [
            merge_spans(starts[first:last], ends[first:last])
            for first, last in zip(bounds, bounds[1:])
        ]
        kept_texts = []
        for first, last, (gap_starts, gap_ends) in zip(
            words.bounds, words.bounds[1:], removed_spans
        ):
            runs = zip([first, *(first + gap_ends)], [*(first + gap_starts), last])
            kept_texts.append(
                b"".join(
                    normalized[space_offsets[start] : space_offsets[end]]
                    for start, end in runs
                )[1:]
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "removed": span_array(removed_spans),
                "kept_text": pa.array(kept_texts, pa.binary()),
            }
        )
