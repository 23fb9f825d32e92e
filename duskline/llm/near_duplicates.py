"""Cluster near-duplicate documents with b-bit MinHash, without enumerating all pairs in a cluster.

1. Documents with identical shingle sets are linked up front and deduplicated to one representative.
2. Documents that match in a band share an LSH *bucket*. Each is first compared with the *hub* (the smallest id) of
   each of its buckets, which connects most of a large cluster at linear cost.
3. Documents still outside a bucket's largest component are compared with the whole bucket, so no edge that would
   change the result is missed.

Comparison has two stages, each run in *tiles* of bounded size: packed signatures filter out dissimilar pairs, and the
full shingle sets verify the remaining candidates. For verification, neighbouring documents are partitioned into
blocks, so a text is shuffled once per block pair that needs it instead of once per document pair.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duskline.llm.arrays import (
    lengths_to_offsets,
    chunk_by_weight,
    concat_ranges,
    run_bounds,
)
from duskline.llm.batches import Batches, list_array, rebatch_by_key
from duskline.llm.components import connected_components
from duskline.llm.exchange import rebatch_records, pack, build_records, unpack
from duskline.llm.frames import TEXT_KEY, keyed_texts, releasing_shuffles
from duskline.llm.sketches import MinHash
from duskline.operators.joins import join_lookup
from duskline.scratch import materialize, materialized

_TILE_KEY = ["low_block", "high_block"]
_PAIR_DTYPE = np.dtype(
    [("low_block", "i8"), ("high_block", "i8"), ("probe", "i8"), ("target", "i8")]
)
_SHINGLES_PER_DOCUMENT = 400
_PAIR_BATCH_SIZE = 20_000


def near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash(), tile_size: int = 1024
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's smallest id) and ``kept`` for each input row.

    Texts are split on whitespace with A-Z lower-cased. Null or blank texts never match. Rows with the same id are
    treated as one document, represented by one of their texts. Rows with a null id are not compared: they are kept and
    have no component. Other columns are ignored. ``tile_size`` is the approximate number of typical-length documents
    on one side of a comparison and does not affect the result.
    """
    texts = keyed_texts(documents)
    with (
        releasing_shuffles(documents.sparkSession),
        materialized(minhash.sketch(texts)) as sketches,
    ):
        shingle_counts = materialize(sketches.select("doc_id", "n_shingles"))
        exact_groups = materialize(_group_exact_duplicates(sketches))
        unique_sketches = sketches.join(
            exact_groups.filter("doc_id = original"), TEXT_KEY, "left_semi"
        ).dropDuplicates(TEXT_KEY)
        with materialized(unique_sketches.drop("digest")) as unique_sketches:
            components = _find_components(texts, unique_sketches, minhash, tile_size)
    with_original = shingle_counts.join(
        exact_groups.filter("doc_id > original"), "doc_id", "left"
    )
    with_original = with_original.withColumn(
        "original", F.coalesce("original", "doc_id")
    )
    labelled = with_original.join(
        components.withColumnRenamed("doc_id", "original"), "original", "left"
    )
    component_id = F.coalesce("component_id", "original")
    is_kept = component_id.eqNullSafe(F.col("doc_id"))
    return labelled.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns.

    If several rows share that id, only one is kept. All rows with a null id are kept.
    """
    kept_ids = near_duplicate_groups(documents, minhash).filter("kept").select("doc_id")
    kept_rows = documents.select("doc_id", F.struct("*").alias("row")).join(
        kept_ids, "doc_id", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64(F.col("row").cast("string")))
    )
    deduplicated = (
        kept_rows.withColumn("place", row_number).filter("place = 1").select("row.*")
    )
    return deduplicated.union(documents.filter(F.col("doc_id").isNull()))


def _group_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each document that has shingles to its ``original``, the smallest id with the same shingle set."""
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    digests = (
        valid_sketches.groupBy("doc_id")
        .agg(F.min(F.struct("digest", "variant")).alias("set"))
        .select("doc_id", "set.*")
    )
    return join_lookup(
        digests,
        digests.groupBy("digest").agg(F.min("doc_id").alias("original")),
        ["digest"],
    ).drop("digest")


def _find_components(
    texts: DataFrame, sketches: DataFrame, minhash: MinHash, tile_size: int
) -> DataFrame:
    banded = sketches.select("doc_id", F.posexplode("bands").alias("band", "bucket"))
    buckets = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("hub"), F.count("*").alias("size")
    )
    with (
        materialized(
            join_lookup(banded, buckets.filter("size > 1"), ["bucket"])
        ) as members,
        materialized(
            _build_blocks(members, sketches, tile_size)
            .join(texts, TEXT_KEY)
            .dropDuplicates(TEXT_KEY)
        ) as candidates,
    ):
        singletons = candidates.withColumn("component_id", F.col("doc_id"))
        components = connected_components(
            _find_links(_hub_tiles(members, tile_size), singletons, minhash)
        )

        # Pairs involving a hub have already been compared, so only the other members remain.
        with materialized(
            _with_component_id(members.filter("size > 2 AND doc_id > hub"), components)
        ) as non_hub_members:
            edges = _find_links(
                _residual_tiles(non_hub_members, tile_size),
                _with_component_id(candidates, components),
                minhash,
            )
    return connected_components(components.union(edges))


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )


def _doc_hash_bucket(num_buckets: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), num_buckets)


def _build_blocks(members: DataFrame, sketches: DataFrame, tile_size: int) -> DataFrame:
    """Group the members' sketches by their smallest hub and partition each group into blocks of bounded weight."""
    with_hub = sketches.join(
        members.groupBy("doc_id").agg(F.min("hub").alias("hub")), "doc_id"
    )
    weight = (F.count("*") + F.sum("n_shingles") / _SHINGLES_PER_DOCUMENT) / 2
    with_hub = join_lookup(
        with_hub,
        with_hub.groupBy("hub").agg(F.ceil(weight / tile_size).alias("blocks")),
        ["hub"],
    )
    band_hashes = F.transform("bands", lambda key: F.hash(key)).alias("bands")
    return with_hub.select(
        *TEXT_KEY,
        F.xxhash64("hub", _doc_hash_bucket(F.col("blocks"))).alias("block"),
        band_hashes,
        "signature",
    )


def _hub_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Build tiles that compare each hub with the other members of its buckets."""
    hub_pairs = members.filter("doc_id > hub").select("hub", "doc_id").distinct()
    hubs = hub_pairs.groupBy("hub").agg(F.ceil(F.count("*") / tile_size).alias("parts"))
    targets = join_lookup(hub_pairs, hubs, ["hub"]).select(
        "hub", _doc_hash_bucket(F.col("parts")).alias("part"), "doc_id"
    )
    tile_members = targets.union(
        hubs.selectExpr("hub", "explode(sequence(0, parts - 1))", "hub")
    )
    return tile_members.selectExpr(
        "xxhash64(hub, part) AS tile", "0 AS band", "doc_id = hub AS probes", "doc_id"
    )


def _residual_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Build tiles that compare documents outside a bucket's largest component with the whole bucket."""
    component_sizes = members.groupBy("bucket", "component_id").count()
    buckets = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "component_id"))["component_id"].alias("largest"),
        F.ceil((F.sum("count") - F.max("count")) / tile_size).alias("rows"),
        F.ceil(F.sum("count") / tile_size).alias("columns"),
    )
    partitioned = join_lookup(members, buckets.filter("rows > 0"), ["bucket"])
    partitioned = partitioned.withColumns(
        {
            "row": _doc_hash_bucket(F.col("rows")),
            "column": _doc_hash_bucket(F.col("columns")),
        }
    )
    probes = partitioned.filter("component_id != largest").withColumn(
        "column", F.expr("explode(sequence(0, columns - 1))")
    )
    targets = partitioned.withColumn("row", F.expr("explode(sequence(0, rows - 1))"))
    tile_members = probes.withColumn("probes", F.lit(True)).unionByName(
        targets.withColumn("probes", F.lit(False))
    )
    return tile_members.select(
        F.xxhash64("bucket", "row", "column").alias("tile"), "band", "probes", "doc_id"
    )


def _find_links(tiles: DataFrame, candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Return verified edges that produce the same connected components as all similar probe-target pairs would."""

    def generate_pairs(batches: Batches) -> Batches:
        tile_batches = rebatch_by_key(batches, ["tile"], 4096)
        return map(
            _pack_pairs_by_tile,
            rebatch_records(
                pairs
                for batch in tile_batches
                for pairs in _candidate_pairs(batch, minhash)
            ),
        )

    def verify_batches(batches: Batches) -> Batches:
        return (
            _verify_pairs(batch, minhash)
            for batch in rebatch_by_key(batches, _TILE_KEY, 64)
        )

    tile_members = (
        tiles.join(candidates.drop("text"), "doc_id")
        .repartition("tile")
        .sortWithinPartitions("tile", "probes")
    )
    packed_pairs = tile_members.mapInArrow(
        generate_pairs, "low_block long, high_block long, ids array<long>, pairs binary"
    )
    with materialized(packed_pairs) as unverified_pairs:
        required_ids = unverified_pairs.select(
            *_TILE_KEY, F.explode("ids").alias("doc_id")
        ).distinct()
        texts = required_ids.join(
            candidates.select("doc_id", "component_id", "text"), "doc_id"
        )
        texts_and_pairs = texts.unionByName(
            unverified_pairs.drop("ids"), allowMissingColumns=True
        )
        return materialize(
            texts_and_pairs.repartition(*_TILE_KEY)
            .sortWithinPartitions(*_TILE_KEY)
            .mapInArrow(verify_batches, "a long, b long")
        )


def _candidate_pairs(batch: pa.RecordBatch, minhash: MinHash) -> Iterator[np.ndarray]:
    """Yield cross-component pairs with sufficiently similar signatures. Tiles must be complete, with targets first."""
    ids, blocks, components, band = (
        batch[name].to_numpy() for name in ("doc_id", "block", "component_id", "band")
    )
    bands, signatures = (
        batch[name].flatten().to_numpy().reshape(len(batch), -1)
        for name in ("bands", "signature")
    )
    is_probe = batch["probes"].to_numpy(zero_copy_only=False)
    tile_starts = run_bounds(batch["tile"].to_numpy())[:-1]
    probes = np.flatnonzero(is_probe)
    tile_indices = np.searchsorted(tile_starts, probes, "right") - 1
    target_counts = np.add.reduceat(~is_probe, tile_starts, dtype=np.int64)[
        tile_indices
    ]
    for chunk in chunk_by_weight(target_counts, _PAIR_BATCH_SIZE):
        x, y = np.repeat(probes[chunk], target_counts[chunk]), concat_ranges(
            tile_starts[tile_indices[chunk]], target_counts[chunk]
        )
        is_cross_component = components[x] != components[y]
        x, y = x[is_cross_component], y[is_cross_component]
        # Deduplicate pairs that share several buckets by comparing them only in the first.
        is_first_shared_band = (bands.take(x, 0) == bands.take(y, 0)).argmax(
            axis=1
        ) >= band[x]
        x, y = x[is_first_shared_band], y[is_first_shared_band]
        similarity = minhash.similarity(
            *(signatures.take(side, 0).view(np.uint64) for side in (x, y))
        )
        x, y = (
            x[similarity >= minhash.least_estimate],
            y[similarity >= minhash.least_estimate],
        )
        yield build_records(
            _PAIR_DTYPE,
            np.minimum(blocks[x], blocks[y]),
            np.maximum(blocks[x], blocks[y]),
            ids[x],
            ids[y],
        )


def _pack_pairs_by_tile(pairs: np.ndarray) -> pa.RecordBatch:
    """Return one row per block pair, with its packed document pairs and their distinct ids."""
    pairs = pairs.take(np.lexsort([pairs[name] for name in _TILE_KEY]))
    bounds = run_bounds(*(pairs[name] for name in _TILE_KEY))
    tiles = [pairs[start:end] for start, end in zip(bounds, bounds[1:])]
    return pa.record_batch(
        {
            **{name: pairs[name][bounds[:-1]] for name in _TILE_KEY},
            "ids": list_array(
                [np.union1d(tile["probe"], tile["target"]) for tile in tiles], np.int64
            ),
            "pairs": pa.array(map(pack, tiles), pa.binary()),
        }
    )


def _verify_pairs(batch: pa.RecordBatch, minhash: MinHash) -> pa.RecordBatch:
    """Verify the pairs in complete tiles by exact Jaccard similarity, skipping pairs that are already connected."""
    texts = batch.filter(batch["text"].is_valid())
    ids, first_indices = np.unique(texts["doc_id"].to_numpy(), return_index=True)
    shingle_sets = minhash.shingle_sets(texts["text"].take(first_indices).to_pylist())
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    shingles, shingle_ids = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    shingle_sets, in_probe = np.split(
        shingle_ids, lengths_to_offsets(sizes)[1:-1]
    ), np.zeros(len(shingles), bool)

    initial_components = texts["component_id"].to_numpy()[first_indices]
    components = initial_components.copy()
    for pairs in rebatch_records(
        unpack(payload, _PAIR_DTYPE)
        for payload in batch["pairs"].drop_null().to_pylist()
    ):
        pairs = pairs.take(np.argsort(pairs["probe"], kind="stable"))
        bounds = run_bounds(pairs["probe"])
        probes = np.searchsorted(ids, pairs["probe"][bounds[:-1]])
        for probe, targets in zip(
            probes, np.split(np.searchsorted(ids, pairs["target"]), bounds[1:-1])
        ):
            targets = targets[components[targets] != components[probe]]
            if not len(targets):
                continue
            in_probe[shingle_sets[probe]] = True
            hits = in_probe.take(
                np.concatenate([shingle_sets[target] for target in targets.tolist()])
            )
            in_probe[shingle_sets[probe]] = False
            intersection_sizes = np.add.reduceat(
                hits, lengths_to_offsets(sizes[targets])[:-1], dtype=np.int64
            )
            is_similar = 100 * intersection_sizes >= minhash.percent * (
                sizes[probe] + sizes[targets] - intersection_sizes
            )
            if is_similar.any():
                components_to_merge = components[np.append(targets[is_similar], probe)]
                components[np.isin(components, components_to_merge)] = (
                    components_to_merge.min()
                )
    changed = components != initial_components
    return pa.record_batch({"a": initial_components[changed], "b": components[changed]})
