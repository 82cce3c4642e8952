"""Detect benchmark contamination in documents using only built-in Spark functions.

A window is a span of consecutive document words with the same length as a benchmark item. The search has four steps:

1. Generate windows around every shingle that also occurs in an item of the same size. All other windows have zero
   similarity to those items, so pruning them does not affect recall, and the corpus is never shuffled.
2. Compute a 64-bit SimHash of the distinct words in each window and item.
3. Split fingerprints into blocks. Two within Hamming distance `r` differ by at most `r // SIMHASH_BLOCKS` bits in
   some block, so an equi-join against the item blocks with up to that many bits flipped finds every such pair.
4. Verify candidates exactly. Similarity is the fraction of the item's shingle weight contained in the window.
   Shingles are weighted by inverse item frequency, so shared question templates contribute little.
"""

import functools
import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_sort,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    explode,
    expr,
    get,
    least,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    shiftrightunsigned,
    size,
    struct,
    transform,
    xxhash64,
)

from gristline.functions.literals import array_literal
from gristline.llm.frames import document_key, stage, exclude_documents
from gristline.plans.bounds import hint_broadcast_if_small
from gristline.plans.joins import join_lookup_with_salting
from gristline.plans.parallel import get_shuffle_partitions

SIMHASH_BITS = 64
SIMHASH_BLOCKS = 6
# Number of benchmark words whose shingles are broadcast per corpus scan. Larger benchmarks need multiple scans.
WORDS_PER_SCAN = 2_000_000

LEAK_SCHEMA = "doc_id bigint, item_id bigint, similarity double, first_word int, n_words int, hamming int"


def extract_words(text_col: str) -> Column:
    """Extract lowercase runs of letters, marks and digits, so matching ignores case, spacing and punctuation."""
    return regexp_extract_all(
        lower(coalesce(text_col, lit(""))), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    radius: int = 17,
    words_per_scan: int = WORDS_PER_SCAN,
) -> DataFrame:
    """Return one `LEAK_SCHEMA` row per matching pair of document and benchmark item (`item_id`, `text`).

    A document matches an item if one of its windows is within Hamming distance `radius` and meets `min_similarity`.
    Each row describes the most similar window, with ties going to the earliest. A document shorter than the item is
    a single window, and an item with fewer than `shingle_words` words is a single shingle. Null texts and texts
    without words never match, long texts are not truncated, and duplicate rows produce one result. Empty input
    produces empty output.
    """
    tokenized = (
        benchmark.select("item_id", extract_words("text").alias("words"))
        .filter(size("words") > 0)
        .distinct()
    )
    keyed_items = tokenized.withColumns(
        {"item": xxhash64("item_id", "words"), "size": size("words")}
    )
    items = stage(
        _with_shingle_weights(
            keyed_items.withColumn("shingles", _build_shingles(shingle_words))
        ),
        "benchmark-items",
    )
    tiles = _build_candidate_tiles(documents, items, shingle_words, words_per_scan)
    if tiles is None:
        return documents.sparkSession.createDataFrame([], LEAK_SCHEMA)

    # Deduplicate tiles by content hash so that repeated passages are searched only once.
    tiles = stage(
        tiles.withColumn("tile", sha2(concat_ws(" ", "size", "words"), 256)),
        "leak-tiles",
    )
    distinct_tiles = (
        tiles.select("tile", "size", "words")
        .distinct()
        .repartition(get_shuffle_partitions(tiles.sparkSession), "tile")
    )
    matches = _with_similarity(
        _find_candidate_items(_windows(distinct_tiles), items, radius),
        items,
        shingle_words,
    )
    sort_key = struct((-col("similarity")).alias("lack"), "place", "size", "hamming")
    matches = matches.filter(col("similarity") >= min_similarity)
    matches = stage(
        matches.groupBy("tile", "item_id").agg(F.min(sort_key).alias("best")),
        "leak-matches",
    )

    document_matches = join_lookup_with_salting(
        tiles.select("document.doc_id", "tile", "first_word"), matches, "tile", "doc_id"
    )
    sort_key = col("best").withField("place", col("first_word") + col("best.place"))
    return (
        document_matches.groupBy("doc_id", "item_id")
        .agg(F.min(sort_key).alias("best"))
        .select(
            "doc_id",
            "item_id",
            (-col("best.lack")).alias("similarity"),
            col("best.place").alias("first_word"),
            col("best.size").alias("n_words"),
            "best.hamming",
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **settings
) -> DataFrame:
    """Drop the documents that `find_leaks` matches to a benchmark item."""
    return exclude_documents(documents, find_leaks(documents, benchmark, **settings))


def with_simhash(df: DataFrame) -> DataFrame:
    """Add a SimHash `fingerprint`, setting each bit that is set in more than half of the distinct `words` hashes.

    Each 64-bit accumulator packs three 21-bit counters, which is enough for two million distinct words.
    """
    lane_bits, lane_mask = 21, 1 | 1 << 21 | 1 << 42

    def build_count_sql(shift: int, mask: int) -> str:
        return f"aggregate(hashes, 0L, (votes, hash) -> votes + (shiftrightunsigned(hash, {shift}) & {mask}L))"

    def build_majority_sql(bit: int) -> str:
        acc_index, lane = (
            (lane_bits, 0)
            if bit == SIMHASH_BITS - 1
            else (bit % lane_bits, bit // lane_bits)
        )
        votes = f"(shiftright(tallies[{acc_index}], {lane * lane_bits}) & {2**lane_bits - 1})"
        return f"shiftleft(bigint(2 * {votes} > size(hashes)), {bit})"

    count_exprs = [
        *(build_count_sql(shift, lane_mask) for shift in range(lane_bits)),
        build_count_sql(SIMHASH_BITS - 1, 1),
    ]
    hashed = df.withColumn(
        "hashes", expr("array_distinct(transform(words, word -> xxhash64(word)))")
    )
    bit_counts = hashed.withColumn("tallies", expr(f"array({', '.join(count_exprs)})"))
    # Keep this non-nullable, or a join would push down a null check that recomputes all counts for every bit.
    fingerprint = expr(
        f"coalesce({' | '.join(map(build_majority_sql, range(SIMHASH_BITS)))}, 0L)"
    )
    return bit_counts.withColumn("fingerprint", fingerprint).drop("hashes", "tallies")


def hamming_join(probes: DataFrame, indexed: DataFrame, radius: int) -> DataFrame:
    """Join on equal `size` and `fingerprint`s within `radius` bits. Return each pair once, with its `hamming` distance."""
    max_flips = radius // SIMHASH_BLOCKS
    boundaries = [
        SIMHASH_BITS * block // SIMHASH_BLOCKS for block in range(SIMHASH_BLOCKS + 1)
    ]
    blocks = [(low, high - low) for low, high in itertools.pairwise(boundaries)]

    def split_into_blocks(fingerprint: Column) -> Column:
        block_values = (
            shiftrightunsigned(fingerprint, low).bitwiseAND(2**width - 1)
            for low, width in blocks
        )
        return array(*block_values)

    max_width = max(width for _, width in blocks)
    masks = array_literal(
        [mask for mask in range(2**max_width) if mask.bit_count() <= max_flips],
        "bigint",
    )
    entries = indexed.withColumnRenamed("fingerprint", "entry")
    entries = entries.select(
        "*", posexplode(split_into_blocks(col("entry"))).alias("block", "exact")
    )
    entries = entries.withColumn(
        "value", explode(expr(f"transform({masks}, mask -> mask ^ exact)"))
    ).drop("exact")

    probe_blocks = probes.select(
        "*", posexplode(split_into_blocks(col("fingerprint"))).alias("block", "value")
    )
    candidates = probe_blocks.join(
        hint_broadcast_if_small(stage(entries, "hamming-index")),
        ["size", "block", "value"],
    )
    diff_bits = col("fingerprint").bitwiseXOR(col("entry"))
    matches = candidates.withColumn("hamming", bit_count(diff_bits)).filter(
        col("hamming") <= radius
    )
    first_block = (
        array_position(
            transform(
                split_into_blocks(diff_bits), lambda bits: bit_count(bits) <= max_flips
            ),
            True,
        )
        - 1
    )
    return matches.filter(col("block") == first_block).drop(
        "block", "value", "fingerprint", "entry"
    )


def _build_shingles(shingle_words: int) -> Column:
    """Build the distinct shingles of `words` as strings, for comparison with an item of `size` words."""
    width = f"least(size, {shingle_words})"
    starts = f"sequence(1, greatest(size(words) - {width}, 0) + 1)"
    return expr(
        f"array_distinct(transform({starts}, start -> array_join(slice(words, start, {width}), ' ')))"
    )


def _with_shingle_weights(items: DataFrame) -> DataFrame:
    """Convert `shingles` to (shingle, weight) pairs, where weight is 1 / the number of distinct items containing it."""
    item_shingles = items.select(
        "item", xxhash64("words").alias("content"), explode("shingles").alias("shingle")
    )
    weights = item_shingles.groupBy("shingle").agg(
        (1 / count_distinct("content")).alias("weight")
    )
    pairs = array_sort(collect_list(struct("shingle", "weight"))).alias("shingles")
    return items.drop("shingles").join(
        item_shingles.join(weights, "shingle").groupBy("item").agg(pairs), "item"
    )


def _build_candidate_tiles(
    documents: DataFrame, items: DataFrame, shingle_words: int, words_per_scan: int
) -> DataFrame | None:
    """Extract document spans (tiles) around item shingles. Each contains the `words` of `size` consecutive windows."""
    width_col = least("size", lit(shingle_words))
    tokenized = documents.select(
        document_key().alias("document"), extract_words("text").alias("words")
    )
    scans = []
    for width, total_words in items.groupBy(width_col).agg(F.sum("size")).collect():
        num_scans = math.ceil(total_words / words_per_scan)
        item_hashes = (
            _hash_shingles(items.filter(width_col == width), width)
            .select("hash", "size")
            .distinct()
        )
        for scan_index in range(num_scans):
            broadcast_hashes = broadcast(
                item_hashes.filter(f"pmod(hash, {num_scans}) = {scan_index}")
            )
            hits = _hash_shingles(tokenized, width).join(broadcast_hashes, "hash")
            min_start = f"greatest(at + {width} - size, 0)"
            max_start = "least(at, greatest(size(words) - size, 0))"
            tile_starts = (
                f"sequence({min_start} - {min_start} % size, {max_start}, size)"
            )
            tiles = hits.select(
                "document",
                "size",
                "words",
                explode(expr(tile_starts)).alias("first_word"),
            )
            scans.append(
                tiles.withColumn(
                    "words", expr("slice(words, first_word + 1, 2 * size - 1)")
                )
            )
    return functools.reduce(DataFrame.union, scans).distinct() if scans else None


def _hash_shingles(df: DataFrame, width: int) -> DataFrame:
    """Explode `words` into one row per shingle, with its start position `at` and its `hash`."""
    # Use an outer explode so Catalyst does not tokenize every text twice just to filter out empty arrays.
    positions = df.select("*", posexplode_outer("words").alias("at", "word")).filter(
        f"at + {width} <= size(words)"
    )
    return positions.withColumn(
        "hash",
        xxhash64("word", *(get("words", col("at") + n) for n in range(1, width))),
    )


def _windows(tiles: DataFrame) -> DataFrame:
    window_starts = explode(expr("sequence(0, greatest(size(words) - size, 0))"))
    return tiles.withColumn("place", window_starts).withColumn(
        "words", expr("slice(words, place + 1, size)")
    )


def _find_candidate_items(
    windows: DataFrame, items: DataFrame, radius: int
) -> DataFrame:
    return hamming_join(
        with_simhash(windows),
        with_simhash(items).select("item", "size", "fingerprint"),
        radius,
    )


def _with_similarity(
    candidates: DataFrame, items: DataFrame, shingle_words: int
) -> DataFrame:
    pairs = candidates.withColumn("held", _build_shingles(shingle_words))
    pairs = pairs.join(
        hint_broadcast_if_small(items.select("item", "item_id", "shingles")), "item"
    )
    matched_weight = "aggregate(shingles, 0D, (total, s) -> total + IF(array_contains(held, s.shingle), s.weight, 0D))"
    total_weight = "aggregate(shingles, 0D, (total, s) -> total + s.weight)"
    return pairs.withColumn("similarity", expr(f"{matched_weight} / {total_weight}"))
