"""Near-duplicate clustering with MinHash LSH, b-bit filtering and exact Jaccard verification.

No step enumerates all pairs in a cluster, and no task holds more than two blocks of bounded size:

1. Documents with identical shingle sets are deduplicated into one *node*.
2. Nodes that share LSH buckets form candidate groups (`family`), which are split into *blocks*.
   Each block is clustered together with its group's most central node, and each local component
   gets one *label*. A cluster of close duplicates therefore takes linear time at any size.
3. A bucket that still has several labels is compared in tiles of signatures, skipping pairs within
   its most common label. Nodes with a candidate match in another block are then verified per block
   pair (`meeting`).
4. The edges between labels are contracted into connected components.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeledger.functions.columns import alias_columns
from changeledger.llm.batches import (
    rebatch_by_bytes,
    from_binary,
    groups,
    sizes_to_offsets,
    rows_to_binary,
    slice_by_bytes,
)
from changeledger.llm.minhash import MinHash
from changeledger.llm.tables import wrap_rows_in_struct, sanitize_text
from changeledger.operators.components import contract_to_stars
from changeledger.operators.joins import lookup_join
from changeledger.runtime import materialize

BLOCK_NODES = 400
_BLOCK_BYTES = 4 << 20


def near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_nodes: int = BLOCK_NODES
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Documents are connected if the Jaccard similarity of their shingle sets reaches the threshold.
    `component_id` is the smallest id in the connected component, and that document is `kept`.
    A null or wordless text matches nothing. Every row is a document regardless of its id: duplicate
    rows give duplicate results, and `component_id` is null only if the component has no other id.
    Other columns are ignored. `block_nodes` controls task size and does not affect the result.
    """
    return _with_canonical_ids(docs, minhash, block_nodes).select(
        "identity.doc_id",
        "n_shingles",
        *alias_columns(
            component_id="keeper.doc_id",
            kept=F.expr("identity.doc_id <=> keeper.doc_id"),
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_nodes: int = BLOCK_NODES
) -> DataFrame:
    """Keep exactly one row per `near_duplicates` component, with all its columns unchanged.

    The row with the smallest id is kept. Ties are broken by row content.
    """
    canonical_ids = _with_canonical_ids(docs, minhash, block_nodes)
    duplicates = materialize(
        canonical_ids.filter("identity != keeper").select("identity").distinct()
    )
    return _join_and_deduplicate(docs, duplicates, "left_anti").select("row.*")


def _with_canonical_ids(
    docs: DataFrame, minhash: MinHash, block_nodes: int
) -> DataFrame:
    """Return each row's `identity`, `n_shingles` and its component's minimum identity (`keeper`)."""
    texts = docs.select("doc_id", "text")
    sketches = materialize(_compute_sketches(texts, minhash))
    node_fields = F.struct("identity", "bytes", "signature", "buckets")
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min_by(node_fields, "identity").alias("first"))
        .select("digest", "first.*", F.monotonically_increasing_id().alias("node"))
    )
    members = materialize(_find_candidate_buckets(nodes))
    candidates = materialize(_assign_blocks(nodes, members, block_nodes))
    labelled = materialize(
        _label_block_components(
            _join_and_deduplicate(texts, candidates, "inner"), minhash
        )
    )
    block_pairs = _find_candidate_block_pairs(members, labelled, minhash, block_nodes)
    roots = contract_to_stars(
        _find_cross_block_edges(block_pairs, labelled, minhash)
    ).toDF("label", "root")

    node_roots = lookup_join(
        labelled.select("digest", "identity", "label"), roots, "label"
    )
    node_roots = node_roots.withColumn("root", F.coalesce("root", "label"))
    canonical_by_root = node_roots.groupBy("root").agg(
        F.min("identity").alias("keeper")
    )
    canonical_by_candidate = lookup_join(node_roots, canonical_by_root, "root").select(
        "digest", "keeper"
    )
    canonical_by_digest = nodes.join(canonical_by_candidate, "digest", "left").select(
        "digest", _canonical_id()
    )
    return lookup_join(sketches, canonical_by_digest, "digest").select(
        "identity", "n_shingles", _canonical_id()
    )


def _row_identity() -> Column:
    """Build a row key that distinguishes duplicate ids by text hash and sorts by id, nulls last."""
    fields = alias_columns(
        no_id=F.isnull("doc_id"),
        doc_id=F.col("doc_id").cast("long"),
        text_hash=F.xxhash64("text"),
    )
    return F.struct(*fields).alias("identity")


def _canonical_id() -> Column:
    return F.coalesce("keeper", "identity").alias("keeper")


def _join_and_deduplicate(docs: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Wrap `docs` in a `row` struct, deduplicate by identity and join to `other` on that key.

    Spark drops duplicates both before and after the shuffle, and the join reuses that shuffle.
    """
    key = F.col("identity").cast("string")
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.xxhash64(tiebreaker))
    )
    ranked = (
        wrap_rows_in_struct(docs, _row_identity())
        .select("row", key.alias("key"))
        .withColumn("repeat", row_number)
    )
    return ranked.filter("repeat = 1").join(other.withColumn("key", key), "key", how)


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            shingle_sets = minhash.shingle_sets(batch["text"])
            minima = minhash.minima(shingle_sets)
            band_keys = minhash.band_keys(minima).ravel()
            yield pa.record_batch(
                {
                    "identity": batch["identity"],
                    "bytes": batch["bytes"],
                    "n_shingles": [len(hashes) for hashes in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets
                    ],
                    "signature": rows_to_binary(minhash.signatures(minima)),
                    "buckets": pa.ListArray.from_arrays(
                        np.arange(0, len(band_keys) + 1, minhash.bands), band_keys
                    ),
                }
            )

    input_df = texts.select(
        _row_identity(),
        *alias_columns(bytes=F.octet_length("text"), text=sanitize_text()),
    )
    sketch_ddl = "n_shingles long, digest binary, signature binary, buckets array<long>"
    return input_df.mapInArrow(
        sketch_batches, f"{input_df.drop('text').schema.toDDL()}, {sketch_ddl}"
    )


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the `node`s of each multi-node `bucket`, with its `size` and minimum node (`leader`)."""
    members = nodes.select(F.explode("buckets").alias("bucket"), "node")
    bucket_stats = members.groupBy("bucket").agg(
        *alias_columns(size=F.count("*"), leader=F.min("node"))
    )
    return lookup_join(members, bucket_stats.filter("size > 1"), "bucket", "inner")


def _assign_blocks(nodes: DataFrame, members: DataFrame, block_nodes: int) -> DataFrame:
    """Assign each node that shares a bucket a primary block (`home`) and list all its `blocks`.

    The node with the most collisions in a group (`centre`) is replicated to all the group's blocks.
    """
    candidates = members.groupBy("node").agg(
        *alias_columns(family=F.min("leader"), collisions=F.sum("size"))
    )
    candidates = nodes.drop("buckets").join(candidates, "node")
    num_blocks = F.greatest(F.count("*") / block_nodes, F.sum("bytes") / _BLOCK_BYTES)
    group_stats = candidates.groupBy("family").agg(
        *alias_columns(
            slices=F.ceil(num_blocks),
            centre=F.max_by("node", F.struct("collisions", "node")),
        )
    )
    primary_slice = _hash_slice_id("node", "slices")
    slice_ids = F.when(
        F.col("node") == F.col("centre"), _all_slice_ids("slices")
    ).otherwise(F.array(primary_slice))
    return lookup_join(candidates, group_stats, "family", "inner").select(
        "node",
        "digest",
        "identity",
        "signature",
        "centre",
        F.xxhash64("family", primary_slice).alias("home"),
        F.transform(slice_ids, lambda slice_id: F.xxhash64("family", slice_id)).alias(
            "blocks"
        ),
    )


def _label_block_components(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Add `label`, the first node of each node's component within its block. `centre` sorts first."""

    def label_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, blocks in groups(batches, "block"):
            root_indices = [
                block.start + _find_local_components(batch[block], "node", minhash)
                for block in blocks
            ]
            labelled = batch.append_column(
                "label", batch["node"].take(np.concatenate(root_indices))
            )
            yield labelled.filter(batch["block"].to_numpy() == batch["home"].to_numpy())

    block_rows = candidates.select(
        "*", *alias_columns(text=sanitize_text("row.text"), block=F.explode("blocks"))
    )
    block_rows = (
        block_rows.repartition("block")
        .sortWithinPartitions("block", F.col("node") != F.col("centre"), "node")
        .select("block", "home", "node", "digest", "identity", "signature", "text")
    )
    return block_rows.mapInArrow(
        label_blocks, f"{block_rows.schema.toDDL()}, label long"
    ).drop("block")


def _find_candidate_block_pairs(
    members: DataFrame, labelled: DataFrame, minhash: MinHash, tile_size: int
) -> DataFrame:
    """Return the block pairs (`meeting`) in which each `node` has a candidate match."""
    node_state = labelled.select("node", "label", "home", "signature")
    members = lookup_join(members.select("bucket", "node"), node_state, "node", "inner")
    label_stats = members.groupBy("bucket", "label").agg(
        *alias_columns(
            size=F.count("*"), first_home=F.min("home"), last_home=F.max("home")
        )
    )
    bucket_stats = label_stats.groupBy("bucket").agg(
        *alias_columns(
            commonest=F.max_by("label", F.struct("size", "label")),
            asking_slices=F.ceil((F.sum("size") - F.max("size")) / tile_size),
            asked_slices=F.ceil(F.sum("size") / tile_size),
            is_spread=F.min("first_home") < F.max("last_home"),
        )
    )
    members = lookup_join(
        members,
        bucket_stats.filter("is_spread AND asking_slices > 0"),
        "bucket",
        "inner",
    )

    # A tile compares a slice of the nodes outside the most common label with a slice of all nodes.
    # Slices are aligned with blocks, so a tile emits few block pairs regardless of bucket size.
    tile_row = F.when(
        F.col("label") != F.col("commonest"), _hash_slice_id("home", "asking_slices")
    )
    tile_col = _hash_slice_id("home", "asked_slices")
    grid_width = F.col("asked_slices")
    tiles = F.array_union(
        F.array_compact(
            F.transform(
                _all_slice_ids("asked_slices"),
                lambda col_id: tile_row * grid_width + col_id,
            )
        ),
        F.transform(
            _all_slice_ids("asking_slices"),
            lambda row_id: row_id * grid_width + tile_col,
        ),
    )
    side_flags = alias_columns(
        asks=tile_row.eqNullSafe(F.expr("tile DIV asked_slices")),
        asked=F.col("tile") % grid_width == tile_col,
    )
    return (
        members.withColumn("tile", F.explode(tiles))
        .select("bucket", "tile", *node_state.columns, *side_flags)
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile")
        .mapInArrow(
            partial(_filter_tile_candidates, minhash=minhash),
            "meeting long, nodes array<long>",
        )
        .groupBy("meeting")
        .agg(F.array_distinct(F.flatten(F.collect_list("nodes"))).alias("nodes"))
        .select("meeting", F.explode("nodes").alias("node"))
    )


def _filter_tile_candidates(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for batch, tiles in groups(batches, "bucket", "tile"):
        node_ids, labels, block_ids, is_left, is_right = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("node", "label", "home", "asks", "asked")
        )
        signatures = _decode_signatures(batch)
        tile_results = []
        for tile in tiles:
            left, right = (
                tile.start + np.flatnonzero(mask[tile]) for mask in (is_left, is_right)
            )
            estimates = minhash.estimates(signatures[left], signatures[right])
            is_unresolved = (labels[left, None] != labels[right]) & (
                block_ids[left, None] != block_ids[right]
            )
            i, j = np.nonzero(is_unresolved & (estimates >= minhash.lowest_estimate))
            block_pairs, pair_indices = np.unique(
                block_ids[left[i]] ^ block_ids[right[j]], return_inverse=True
            )
            rows = np.concatenate([left[i], right[j]])
            pair_indices, rows = np.divmod(
                np.unique(np.tile(pair_indices, 2) * len(batch) + rows), len(batch)
            )
            tile_results.append(
                (block_pairs, np.bincount(pair_indices), node_ids[rows])
            )
        block_pairs, sizes, nodes = map(np.concatenate, zip(*tile_results))
        nodes_per_pair = pa.ListArray.from_arrays(sizes_to_offsets(sizes), nodes)
        yield pa.record_batch({"meeting": block_pairs, "nodes": nodes_per_pair})


def _find_cross_block_edges(
    block_pairs: DataFrame, labelled: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return verified edges between labels, limited to a spanning forest per block pair."""

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, pair_slices in groups(batches, "meeting"):
            root_indices = [
                pair.start + _find_local_components(batch[pair], "label", minhash)
                for pair in pair_slices
            ]
            root_labels = batch["label"].take(np.concatenate(root_indices))
            yield pa.record_batch({"high": batch["label"], "low": root_labels})

    return (
        lookup_join(
            block_pairs,
            labelled.select("node", "label", "signature", "text"),
            "node",
            "inner",
        )
        .repartition("meeting")
        .sortWithinPartitions("meeting", "label")
        .mapInArrow(verify_candidates, "high long, low long")
        .filter("high != low")
    )


def _find_local_components(
    block: pa.RecordBatch, label_column: str, minhash: MinHash
) -> np.ndarray:
    """Return the index of the first row in each row's connected component.

    Rows are connected by a shared `label_column` value or a verified match. Exact Jaccard similarity
    is computed only for pairs that pass the estimate cutoff and are not yet connected.
    """
    _, first_rows, inverse = np.unique(
        block[label_column].to_numpy(), return_index=True, return_inverse=True
    )
    component = first_rows[inverse]
    signatures = _decode_signatures(block)
    is_candidate = minhash.estimates(signatures, signatures) >= minhash.lowest_estimate
    is_candidate &= component[:, None] < component
    if not is_candidate.any():
        return component

    texts = block["text"]
    shingle_sets = [
        hashes
        for chunk in slice_by_bytes(texts)
        for hashes in minhash.shingle_sets(texts[chunk])
    ]
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    shingles, shingle_ids = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    shingle_sets, in_current_set = np.split(
        shingle_ids, np.cumsum(sizes)[:-1]
    ), np.zeros(len(shingles), bool)
    for row in np.flatnonzero(is_candidate.any(axis=1)):
        candidates = np.flatnonzero(is_candidate[row] & (component != component[row]))
        if not len(candidates):
            continue
        in_current_set[shingle_sets[row]] = True
        hits = in_current_set[
            np.concatenate([shingle_sets[candidate] for candidate in candidates])
        ]
        in_current_set[shingle_sets[row]] = False
        intersection = np.add.reduceat(
            hits, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        union = sizes[row] + sizes[candidates] - intersection
        to_merge = component[
            [row, *candidates[100 * intersection >= minhash.threshold_percent * union]]
        ]
        component[np.isin(component, to_merge)] = to_merge.min()
    return component


def _decode_signatures(batch: pa.RecordBatch) -> np.ndarray:
    return from_binary(batch["signature"], np.uint64)[0].reshape(len(batch), -1)


def _hash_slice_id(key_column: str, num_slices_column: str) -> Column:
    return F.pmod(F.xxhash64(key_column), num_slices_column)


def _all_slice_ids(num_slices_column: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(num_slices_column) - 1)
