"""A word unigram model with add-one smoothing, used as a baseline for language model scores.

The vocabulary grows with the corpus, so it is kept as a DataFrame. The most frequent words are broadcast and scored
map-side. Only the remaining words, none frequent enough to cause skew, go through a shuffle join with their counts.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    size,
    struct,
)

from gristline.llm.batches import (
    to_list_array,
    map_column,
    map_batch_slices,
    lengths_to_offsets,
    cache_per_worker,
    split_words,
)
from gristline.llm.frames import stage

MAX_BROADCAST_WORDS = 500_000
MAX_BROADCAST_BYTES = 24 << 20
# Memory budget for one task's hash table of counts, and the per-entry overhead on top of two copies of the word.
TABLE_BYTES, ENTRY_BYTES = 32 << 20, 100
# Words are never empty, so the empty string is safe to use as the end-of-text token.
END = ""


def word_counts(texts: DataFrame) -> DataFrame:
    """Return the count `n` of each ASCII-lowercased `word` in `text`, including one `END` token per row."""

    def count_words(batch_slice: pa.RecordBatch) -> list:
        words = split_words(batch_slice["text"].fill_null(""))
        vocabulary = pa.concat_arrays(
            [words.vocabulary, pa.array([END], words.vocabulary.type)]
        )
        return [vocabulary, np.append(np.bincount(words.codes), batch_slice.num_rows)]

    partial_counts = map_batch_slices(
        texts.select("text"), "text", "word string, n bigint", count_words
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def score_words(
    documents: DataFrame,
    counts: DataFrame,
    key: Column,
    copied_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Return `key`, `n_tokens`, `n_known`, `train_tokens` and `base_score` per row, using counts from `word_counts`.

    A text's tokens are its words plus `END`. `base_score` sums `log10((c + 1) / (N + V + 1))` over them, where `c` is
    the token's count, `N` (`train_tokens`) is the sum of all counts and `V` is the vocabulary size. A null or empty
    text has only the `END` token. Duplicate rows are preserved, and empty input returns an empty result.
    """
    counts = stage(counts, "word-counts")
    sums = (
        coalesce(F.sum(column), lit(0))
        for column in ("n", 2 * octet_length("word") + ENTRY_BYTES)
    )
    total_tokens, table_bytes, vocab_size = counts.agg(*sums, count("*")).first()
    frequent_words = get_most_frequent_words(counts, copied_words).toArrow()
    get_broadcast_counts = cache_per_worker(
        documents.sparkSession, pa.Table.combine_chunks, frequent_words
    )

    def score_frequent_words(texts: pa.Array) -> list:
        words = split_words(texts)
        vocabulary = pa.concat_arrays(
            [words.vocabulary.cast(pa.string()), pa.array([END])]
        )
        codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
        offsets = words.offsets + np.arange(len(words.offsets))
        vocab_indices = pc.index_in(get_broadcast_counts()["word"], vocabulary)
        vocab_counts = np.zeros(len(vocabulary))
        vocab_counts[vocab_indices.drop_null().to_numpy()] = (
            get_broadcast_counts()["n"].filter(vocab_indices.is_valid()).to_numpy()
        )
        log_counts = np.log10(vocab_counts + 1)[codes]
        is_rare = log_counts == 0
        rare_words = to_list_array(
            vocabulary.take(codes[is_rare]), lengths_to_offsets(is_rare)[offsets]
        )
        return [np.diff(offsets), np.add.reduceat(log_counts, offsets[:-1]), rare_words]

    schema = "n_tokens bigint, common_logs double, rare_words array<string>"
    scored = map_column(
        documents.select(struct(key).alias("key"), "text"),
        "text",
        schema,
        score_frequent_words,
    )
    indexed = scored.withColumns(
        {"row": monotonically_increasing_id(), "n_rare": size("rare_words")}
    )
    indexed = stage(indexed, "word-scores")
    if table_bytes <= TABLE_BYTES * int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        counts = counts.hint("shuffle_hash")
    rare_df = indexed.select("row", explode("rare_words").alias("word")).join(
        counts, "word"
    )
    rare_df = rare_df.groupBy("row").agg(
        count("*").alias("rare_known"), F.sum(log10(col("n") + 1)).alias("rare_logs")
    )
    log_count_sum = col("common_logs") + coalesce("rare_logs", lit(0.0))
    return indexed.join(rare_df, "row", "left").select(
        "key.*",
        "n_tokens",
        expr("n_tokens - n_rare + coalesce(rare_known, 0)").alias("n_known"),
        lit(total_tokens).cast("bigint").alias("train_tokens"),
        (
            log_count_sum - col("n_tokens") * math.log10(total_tokens + vocab_size + 1)
        ).alias("base_score"),
    )


def get_most_frequent_words(
    counts: DataFrame, max_words: int, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return all words at or above the lowest count threshold that satisfies both `max_words` and `max_bytes`.

    The threshold comes from a histogram, which avoids sorting the vocabulary. Long words are included because an
    address in a footer can be as frequent as any other word.
    """
    frequency_bin = floor(8 * log2("n"))
    histogram = counts.groupBy(frequency_bin).agg(
        count("*"), F.sum(octet_length("word"))
    )
    min_bin, total_words, total_bytes = math.inf, 0, 0
    for bin_index, n_words, n_bytes in sorted(histogram.collect(), reverse=True):
        total_words = total_words + n_words
        total_bytes = total_bytes + n_bytes
        if total_words <= max_words and total_bytes <= max_bytes:
            min_bin = bin_index
    return counts.filter(frequency_bin >= min_bin)
