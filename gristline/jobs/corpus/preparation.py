"""Corpus cleaning, summary statistics and TF-IDF weighting."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gristline.functions.strings import word_count
from gristline.ml.text_models import Vocabulary
from gristline.operators import text
from gristline.operators.quantiles import distribution, quantile
from gristline.plans.bounds import literal_table
from gristline.plans.lineage import new_work_dir
from gristline.plans.parallel import ensure_parallelism
from gristline.sources.folders import read_text_folders
from gristline.sources.schemas import SCHEMAS
from gristline.sources.stored import StoredTable
from gristline.sources.tables import detect_format, load_table, read_table, table_path

# Default word lists: inflected forms with their lemmas, and stop words for cleaned text and for vocabularies.
LEMMAS = {
    "is": "be",
    "are": "be",
    "was": "be",
    "were": "be",
    "has": "have",
    "had": "have",
    "these": "this",
}
CLEANING_STOP_WORDS = (
    "the",
    "of",
    "and",
    "to",
    "in",
    "it",
    "that",
    "for",
    "on",
    "with",
)
VOCABULARY_STOP_WORDS = ("the", "of", "and", "to", "in", "is", "it", "that")

VOCABULARY_LIMITS = text.VocabularyLimits(
    max_terms=1000, min_df=2, max_df=0.95, stop_words=VOCABULARY_STOP_WORDS
)
CLEAN_SCHEMA = "doc_id bigint, source string, clean_text string, n_tokens int"


def load_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Load `doc_id` and `text` for documents with non-null text."""
    return ensure_parallelism(
        load_table(spark, tables, "documents").select("doc_id", "text").dropna(),
        "doc_id",
    )


def load_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Tokenise documents with non-null text and return `doc_id` and `terms`."""
    return load_texts(spark, tables).select("doc_id", text.terms("text").alias("terms"))


def clean_documents(
    documents: DataFrame,
    lexicon: DataFrame,
    stop_words: Collection[str],
    mode: str = "ascii",
) -> DataFrame:
    """Tokenise and lemmatise each document, then remove stop words and single-character tokens."""
    tokenised = documents.select(
        "doc_id", "source", text.clean_tokens("text", mode).alias("tokens")
    )
    filtered_tokens = text.without_stop_words("tokens", stop_words, min_length=2)
    cleaned = text.lemmatize(tokenised, "doc_id", "tokens", lexicon).withColumn(
        "tokens", filtered_tokens
    )
    return cleaned.selectExpr(
        "doc_id",
        "source",
        "array_join(tokens, ' ') AS clean_text",
        "size(tokens) AS n_tokens",
    )


def clean_corpus(
    spark: SparkSession,
    documents: str,
    target: str,
    lexicon: str | None = None,
    stop_words: Sequence[str] = CLEANING_STOP_WORDS,
    mode: str = "ascii",
) -> DataFrame:
    """Clean a corpus and write it to `target`, or return the existing output if an earlier run completed.

    `documents` is a table, or a directory tree with one UTF-8 file per document. `lexicon` is a table of `form` and
    `lemma`. `mode` sets the characters to keep: 'ascii' (letters and digits), 'letters' (ASCII only) or 'unicode'.
    """

    def build() -> DataFrame:
        is_table = detect_format(spark, documents) is not None
        corpus = (
            read_table(spark, documents, "documents")
            if is_table
            else read_text_folders(spark, documents)
        )
        default_lemmas = literal_table(spark, LEMMAS.items(), SCHEMAS["lexicon"])
        lemmas = read_table(spark, lexicon, "lexicon") if lexicon else default_lemmas
        return clean_documents(
            ensure_parallelism(corpus, "doc_id"), lemmas, stop_words, mode
        )

    return StoredTable(spark, target, CLEAN_SCHEMA).read_or_build(build)


def corpus_clean_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Return the cleaned, lemmatised and filtered documents, as stored for the text models."""
    return clean_corpus(
        spark, table_path(tables, "documents"), new_work_dir(spark, "clean-corpus")
    )


def corpus_token_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    """Count the occurrences of each token in the raw corpus."""
    return text.token_frequencies(load_texts(spark, tables))


def corpus_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row with the corpus size, median document length, vocabulary size and most frequent token."""
    length_stats = distribution(
        load_table(spark, tables, "documents"), word_count("text")
    ).agg(
        expr("coalesce(sum(n), 0) AS n_documents"),
        quantile(0.5).alias("median_tokens"),
        expr("coalesce(sum(n * value), 0) AS n_tokens"),
    )
    token_stats = corpus_token_frequencies(spark, tables).selectExpr(
        "struct(count(*) AS n_distinct, min(struct(-frequency AS negated, token)) AS top)"
    )
    return length_stats.withColumn("tokens", token_stats.scalar()).selectExpr(
        *length_stats.columns,
        "tokens.n_distinct",
        "tokens.top.token AS top_token",
        "-tokens.top.negated AS top_count"
    )


def tfidf_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Compute counts and TF-IDF weights per document and term for the 1,000 most frequent terms after filtering."""
    documents = load_terms(spark, tables)
    return Vocabulary.fit(documents, VOCABULARY_LIMITS).long_form(documents, "doc_id")
