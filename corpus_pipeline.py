"""Corpus preprocessing pipeline: language filtering, line dedup, near-dedup, decontamination and BPE encoding.

Each stage consumes the previous stage's output and writes its result as Parquet to the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, struct

from gristline.llm.bpe import encode_documents
from gristline.llm.chunks import get_tokenizer_path
from gristline.llm.decontamination import drop_contaminated
from gristline.llm.frames import stage
from gristline.llm.language_id import UNDETERMINED, fit_references, identify_languages
from gristline.llm.line_dedup import drop_repeated_lines
from gristline.llm.near_duplicates import drop_near_duplicates
from gristline.llm.queries import WORD_TOKENIZER
from gristline.llm.tables import read_corpus_table

MIN_LANGUAGE_SCORE = 0.5


def _with_operator_columns(docs: DataFrame) -> DataFrame:
    """Select the operator inputs, and nest the original columns in `row` so operator outputs cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose predicted language scores below `MIN_LANGUAGE_SCORE`."""
    identified = identify_languages(_with_operator_columns(docs), fit_references(docs))
    is_known_language = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return identified.filter(is_known_language).select("row.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in ten or more documents, then drop documents left with only whitespace."""
    cleaned = drop_repeated_lines(_with_operator_columns(docs)).filter(
        col("text").rlike(r"\S")
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return cleaned.select(row.alias("row")).select("row.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document, returning `doc_id`, token `ids`, token count and the SHA-256 of the decoded text."""
    encoded = encode_documents(
        docs, get_tokenizer_path(WORD_TOKENIZER), with_decoded=True
    )
    token_count = size("ids").cast("bigint")
    digest = sha2("decoded", 256)
    return encoded.select(
        "doc_id", "ids", token_count.alias("n_tokens"), digest.alias("decoded_sha256")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name)
    return docs
