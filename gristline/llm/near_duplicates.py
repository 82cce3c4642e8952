"""Near-duplicate clustering: MinHash LSH candidates, Bayesian early-stopping pruning and exact set verification.

A cluster may contain a third of the corpus, so its pairs are never enumerated and no single task processes all of it:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each representative that shares an LSH bucket is assigned a `home`, the smallest node in any of its buckets. Nodes
   with the same `home` are split into blocks of bounded size, and each block is verified together with its `home`
   node. This connects most of every cluster in linear time.
3. Only buckets that still span multiple components can contribute a useful edge. They are compared in tiles, using
   signatures only and skipping pairs within the bucket's largest component. The documents of each surviving pair are
   shuffled to the verification cell for their two blocks and verified as in step 2.

The result equals the connected components of all LSH candidate pairs that pass both pruning and verification.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from gristline.llm.batches import (
    to_list_array,
    map_column,
    lengths_to_offsets,
    get_bytes_and_offsets,
)
from gristline.llm.components import find_connected_components
from gristline.llm.frames import document_key, stage
from gristline.llm.minhash import (
    VALUE_TYPE,
    ExactShingleSets,
    MinHashConfig,
    compute_min_agreements,
    compute_sketches,
    iter_candidate_pairs,
)
from gristline.plans.bounds import hint_broadcast_if_small
from gristline.plans.joins import join_lookup_with_salting

BLOCK_ROWS = 500
# When sizing blocks, a document counts as one extra row per this many shingles.
SHINGLES_PER_ROW = 1000


def group_near_duplicates(
    documents: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest `doc_id` in the cluster) and `kept` for every row.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle becomes a single
    shingle, and long texts are not truncated. Null texts and texts without words have no shingles and match nothing.
    Duplicate rows are preserved and all get the same result. `component_id` is null only if every `doc_id` in the
    component is null. Empty input produces empty output.
    """
    groups = _assign_groups(documents, config, block_rows)
    is_kept = col("document.doc_id").eqNullSafe(col("first.doc_id")).alias("kept")
    return groups.select(
        "document.doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        is_kept,
    )


def drop_near_duplicates(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one row with the smallest `doc_id` from each near-duplicate cluster, preserving all columns.

    Texts without words belong to no cluster and are always kept.
    """
    groups = _assign_groups(documents, config, BLOCK_ROWS).filter("n_shingles > 0")
    dedup_flags = groups.groupBy("document").agg(
        bool_or(col("document") == col("first")).alias("kept"), count("*").alias("rows")
    )
    dedup_flags = stage(
        dedup_flags.filter("NOT kept OR rows > 1").drop("rows"), "copies"
    )
    keyed = documents.select(struct("*").alias("row"), document_key().alias("document"))
    deduplicated = keyed.join(
        hint_broadcast_if_small(dedup_flags), "document", "left_anti"
    )
    if not (duplicate_keys := dedup_flags.filter("kept")).isEmpty():
        duplicate_rows = keyed.join(
            hint_broadcast_if_small(duplicate_keys), "document", "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            duplicate_rows.dropDuplicates(["document"])
        )
    return deduplicated.select("row.*")


def _assign_groups(
    documents: DataFrame, config: MinHashConfig, block_rows: int
) -> DataFrame:
    """Return `document`, `n_shingles` and the cluster's canonical document (`first`) for every row."""
    texts = documents.select(document_key().alias("document"), "text")
    schema = "n_shingles bigint, digest binary, signature binary"
    sketches = stage(
        map_column(
            texts, "text", schema, lambda batch: compute_sketches(batch, config)
        ),
        "sketches",
    )

    def first_by_id(*columns: str) -> Column:
        return F.min(
            struct(isnull("document.doc_id").alias("unnamed"), "document", *columns)
        ).alias("first")

    by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
    nodes = by_digest.agg(
        first_by_id("n_shingles", "signature"), count("*").alias("copies")
    )
    nodes = stage(
        nodes.select(
            monotonically_increasing_id().alias("node"), "digest", "copies", "first.*"
        ),
        "sets",
    )
    roots = _find_component_roots(
        nodes.select("node", "document", "n_shingles", "signature"),
        texts,
        config,
        block_rows,
    )

    labelled = _with_component_labels(nodes, roots)
    groups = (
        labelled.groupBy("label")
        .agg(first_by_id(), F.sum("copies").alias("rows"))
        .filter("rows > 1")
    )
    groups = stage(
        groups.select("label", col("first.document").alias("first")), "groups"
    )
    canonical_docs = stage(
        join_lookup_with_salting(labelled, groups, "label", "node").select(
            "digest", "first"
        ),
        "grouped-sets",
    )
    grouped = join_lookup_with_salting(
        sketches, canonical_docs, "digest", "document", "left"
    )
    return grouped.select(
        "document", "n_shingles", coalesce("first", "document").alias("first")
    )


def _find_component_roots(
    nodes: DataFrame, texts: DataFrame, config: MinHashConfig, block_rows: int
) -> DataFrame:
    """Return `node` and its component's `root` for each representative connected to a smaller node."""
    memberships = _find_shared_buckets(nodes, config)
    candidates = _build_candidates(nodes, memberships, texts, block_rows)

    block_members = candidates.select("node", col("block").alias("cell"))
    home_nodes = candidates.select(
        col("home").alias("node"), col("block").alias("cell")
    )
    assignments = (
        block_members.union(home_nodes)
        .distinct()
        .withColumns({"side": lit(0), "label": col("node")})
    )
    roots = find_connected_components(_verify_edges(assignments, candidates, config))

    tiles = _build_comparison_tiles(
        memberships, _with_component_labels(candidates.drop("text"), roots), block_rows
    )
    assignments = _with_component_labels(
        _assign_verification_cells(tiles, compute_min_agreements(config)), roots
    )
    return find_connected_components(
        roots.union(_verify_edges(assignments, candidates, config))
    )


def _with_component_labels(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add a `label` column identifying the connected component of each row's `node`."""
    return (
        df.join(hint_broadcast_if_small(roots), "node", "left")
        .withColumn("label", coalesce("root", "node"))
        .drop("root")
    )


def _find_shared_buckets(nodes: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return `node`, `bucket` and `leader` (the bucket's smallest node) for LSH buckets with at least two nodes."""
    band_bytes = config.band_values * VALUE_TYPE.itemsize
    bands = nodes.selectExpr(
        "node", "signature", f"explode(sequence(0, {config.bands - 1})) AS band"
    )
    bucket = expr(
        f"xxhash64(band, substring(signature, 1 + band * {band_bytes}, {band_bytes}))"
    )
    members = bands.select("node", bucket.alias("bucket"))
    shared = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("leader"), count("*").alias("n"))
        .filter("n > 1")
    )
    return stage(
        join_lookup_with_salting(
            members, stage(shared.drop("n"), "shared-buckets"), "bucket", "node"
        ),
        "memberships",
    )


def _build_candidates(
    nodes: DataFrame, memberships: DataFrame, texts: DataFrame, block_rows: int
) -> DataFrame:
    """Return `home`, `block`, `signature` and `text` for every `node` that shares a bucket."""
    homes = stage(
        nodes.join(
            memberships.groupBy("node").agg(F.min("leader").alias("home")), "node"
        ),
        "homes",
    )
    size_in_blocks = F.sum(1 + col("n_shingles") / SHINGLES_PER_ROW) / block_rows
    skewed = stage(
        homes.groupBy("home")
        .agg(ceil(size_in_blocks).alias("blocks"))
        .filter("blocks > 1"),
        "crowded-homes",
    )
    block_id = xxhash64("home", pmod(xxhash64("node"), coalesce("blocks", lit(1))))
    blocks = join_lookup_with_salting(homes, skewed, "home", "node", "left").withColumn(
        "block", block_id
    )
    candidate_texts = texts.join(
        hint_broadcast_if_small(homes.select("document")), "document", "left_semi"
    )
    candidates = blocks.join(candidate_texts.dropDuplicates(["document"]), "document")
    return stage(
        candidates.select("node", "home", "block", "signature", "text"), "candidates"
    )


def _build_comparison_tiles(
    memberships: DataFrame, labelled: DataFrame, block_rows: int
) -> DataFrame:
    """Build `members` lists that cover every pair in a bucket, except pairs within its largest component.

    Nodes outside the largest component are split into slices 0 to `rest - 1`, and the largest component into the
    slices after them. A tile is one of the first `rest` slices, either alone or paired with a later slice. Slices are
    assigned by block, so each tile maps to few verification cells.
    """
    members = memberships.join(labelled.select("node", "label"), "node")
    component_sizes = members.groupBy("bucket", "label").count()
    slice_counts = component_sizes.groupBy("bucket").agg(
        F.max(struct("count", "label"))["label"].alias("largest"),
        ceil(F.max("count") / block_rows).alias("main"),
        ceil((F.sum("count") - F.max("count")) / block_rows).alias("rest"),
    )
    slice_counts = stage(slice_counts.filter("rest > 0"), "open-buckets")
    members = join_lookup_with_salting(
        memberships, slice_counts, "bucket", "node"
    ).join(labelled, "node")

    in_largest = col("label") == col("largest")
    block_hash = xxhash64("block")
    slice_id = when(in_largest, col("rest") + pmod(block_hash, "main")).otherwise(
        pmod(block_hash, "rest")
    )
    last_partner = (
        when(in_largest, col("rest")).otherwise(col("rest") + col("main")) - 1
    )
    exploded = members.withColumn("slice", slice_id).withColumn(
        "partner", explode(sequence(lit(0), last_partner))
    )
    member = struct(
        "node",
        "label",
        "block",
        "signature",
        expr("int(slice > partner)").alias("side"),
    )
    tile_key = ["bucket", least("slice", "partner"), greatest("slice", "partner")]
    return (
        exploded.groupBy(*tile_key)
        .agg(collect_list(member).alias("members"))
        .select("members")
    )


def _to_signature_matrix(signatures: pa.Array) -> np.ndarray:
    return (
        get_bytes_and_offsets(signatures)[0]
        .view(VALUE_TYPE)
        .reshape(len(signatures), -1)
    )


def _assign_verification_cells(
    tiles: DataFrame, min_agreements: list[int]
) -> DataFrame:
    """Assign both nodes of each cross-component pair that survives pruning to the cell for their two blocks.

    The same block pair recurs across many bands. Each occurrence yields one node list, no longer than a block, and a
    cell's lists are merged and deduplicated before any documents are shuffled to it.
    """

    def find_block_pairs(batch: pa.RecordBatch) -> pa.RecordBatch:
        members = batch["members"].flatten()
        nodes, labels, blocks, sides = (
            members.field(name).to_numpy()
            for name in ("node", "label", "block", "side")
        )
        signatures = _to_signature_matrix(members.field("signature"))
        (block_ids, blocks), (node_ids, nodes) = np.unique_inverse(
            blocks
        ), np.unique_inverse(nodes)
        packed_keys = []
        for start, stop in itertools.pairwise(
            lengths_to_offsets(batch["members"].value_lengths().to_numpy())
        ):
            for left, right in iter_candidate_pairs(
                signatures[start:stop],
                labels[start:stop],
                sides[start:stop],
                min_agreements,
            ):
                rows = start + np.append(left, right)
                paired_rows = start + np.append(right, left)
                block_pairs = blocks[rows] * len(block_ids) + blocks[paired_rows]
                packed_keys.append(np.unique(block_pairs * len(node_ids) + nodes[rows]))
        block_pairs, node_indices = np.divmod(
            np.unique(np.concatenate(packed_keys)), len(node_ids)
        )
        block_pairs, offsets = np.unique(block_pairs, return_index=True)
        own_blocks, other_blocks = np.divmod(block_pairs, len(block_ids))
        node_lists = to_list_array(
            node_ids[node_indices], np.append(offsets, len(node_indices))
        )
        return pa.record_batch(
            {
                "own": block_ids[own_blocks],
                "other": block_ids[other_blocks],
                "visitors": node_lists,
            }
        )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (find_block_pairs(batch) for batch in batches if batch.num_rows)

    by_block_pair = tiles.mapInArrow(
        compare_tiles, "own bigint, other bigint, visitors array<bigint>"
    ).groupBy("own", "other")
    merged = by_block_pair.agg(
        array_distinct(flatten(collect_list("visitors"))).alias("visitors")
    )
    cell = xxhash64(least("own", "other"), greatest("own", "other"))
    side = expr("int(own > other)")
    return merged.select(
        explode("visitors").alias("node"), cell.alias("cell"), side.alias("side")
    )


def _verify_edges(
    assignments: DataFrame, candidates: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Verify pairs by exact comparison and return a spanning forest of each cell's labels (fewer edges than rows)."""
    min_agreements = compute_min_agreements(config)

    def verify_cell(cell: pa.Table) -> pa.Table:
        label_ids, initial_labels = np.unique(
            cell["label"].to_numpy(), return_inverse=True
        )
        labels = initial_labels.copy()
        signatures = _to_signature_matrix(cell["signature"].combine_chunks())
        shingle_sets = ExactShingleSets(cell["text"].combine_chunks(), config)
        for left, right in iter_candidate_pairs(
            signatures, labels, cell["side"].to_numpy(), min_agreements
        ):
            rows, offsets = np.unique(left, return_index=True)
            for row, neighbors in zip(rows.tolist(), np.split(right, offsets[1:])):
                if len(neighbors := neighbors[labels[neighbors] != labels[row]]):
                    to_merge = np.append(
                        labels[neighbors[shingle_sets.reach_threshold(row, neighbors)]],
                        labels[row],
                    )
                    labels[np.isin(labels, to_merge)] = to_merge.min()
        changed = labels != initial_labels
        return pa.table(
            {
                "node": label_ids[initial_labels[changed]],
                "root": label_ids[labels[changed]],
            }
        )

    cells = assignments.join(
        candidates.select("node", "signature", "text"), "node"
    ).groupBy("cell")
    return cells.applyInArrow(verify_cell, "node bigint, root bigint")
