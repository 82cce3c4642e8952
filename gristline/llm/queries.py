"""Queries that run each corpus operator on a full table and summarize the results as counts and hashes for auditing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    sha2,
    size,
    transform,
)

from gristline.llm.bpe import encode_documents
from gristline.llm.chunks import get_tokenizer_path
from gristline.llm.decontamination import find_leaks
from gristline.llm.frames import document_key
from gristline.llm.language_id import fit_references, identify_languages
from gristline.llm.language_model import score_documents
from gristline.llm.line_dedup import drop_repeated_lines
from gristline.llm.minhash import MinHashConfig
from gristline.llm.near_duplicates import group_near_duplicates
from gristline.llm.page_text import (
    extract_main_text,
    fit_page_model,
    label_by_markup,
    sample_pages,
)
from gristline.llm.secret_scan import STRONG_RULE_NAMES, find_secrets
from gristline.llm.tables import read_corpus_table
from gristline.llm.token_store import read_token_store, write_token_store
from gristline.llm.vector_search import nearest_neighbors
from gristline.llm.word_baseline import score_words, word_counts
from gristline.plans.lineage import new_work_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
DOCUMENT_END_ID = 2
MARKUP_LABELLED_PAGES = 1000


def held_out(n_folds: int) -> Column:
    """Flag documents in the one fold out of `n_folds` that is excluded from training. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2).alias("held_out")
    )


def repeated_line_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count each document's lines dropped for appearing in ten or more documents, and hash the remaining text."""
    cleaned = drop_repeated_lines(
        read_corpus_table(spark, tables, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's log10 probability under the attention model and word-count baseline, holding out 1/7."""
    documents = read_corpus_table(spark, tables, "documents")
    join_key = document_key().alias("document")
    baseline = score_words(
        documents, word_counts(documents.filter(~held_out(7))), join_key
    )
    scores = score_documents(
        documents, ~held_out(7), get_tokenizer_path(BYTE_TOKENIZER), join_key
    )
    joined = baseline.join(scores.dropDuplicates(["document"]), "document").select(
        "document.doc_id", "*"
    )
    return joined.select(
        "doc_id", held_out(7), *baseline.columns[1:], "score", "n_subwords"
    )


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Return the benchmark items found in each document, with the position and similarity of the matching passage."""
    return find_leaks(
        read_corpus_table(spark, tables, "documents"),
        read_corpus_table(spark, tables, "benchmark"),
    )


def secret_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's credential spans, with counts and a hash of the high-confidence matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_secrets(read_corpus_table(spark, tables, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in STRONG_RULE_NAMES
        ),
        sha2(format_spans(filter_spans(*STRONG_RULE_NAMES)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def embedding_neighbors(spark: SparkSession, tables: str) -> DataFrame:
    """Find the five nearest neighbors by cosine similarity for every embedding whose id is divisible by 50."""
    return nearest_neighbors(
        read_corpus_table(spark, tables, "embeddings"), col("vec_id") % 50 == 0, k=5
    )


def page_main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the main text of every page, using a model trained on pages with main-content markup."""
    pages = read_corpus_table(spark, tables, "pages")
    model = fit_page_model(label_by_markup(sample_pages(pages, MARKUP_LABELLED_PAGES)))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extract_main_text(pages, model).select(
        "page_id", "url", "text", n_chars, "confidence"
    )


def bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's BPE token count, with hashes of the token ids and the decoded text."""
    documents = read_corpus_table(spark, tables, "documents")
    return encode_documents(
        documents, get_tokenizer_path(WORD_TOKENIZER), with_decoded=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_store_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents to a token store, read it back, and return each document's offset, length and checksum."""
    documents = read_corpus_table(spark, tables, "documents")
    store_dir = new_work_dir(spark, "token-store")
    write_token_store(
        documents, store_dir, get_tokenizer_path(BYTE_TOKENIZER), DOCUMENT_END_ID
    )
    return read_token_store(spark, store_dir, as_bytes=True).select(
        "doc_id",
        "start",
        expr("octet_length(ids) div 4 AS n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with Jaccard similarity of at least 0.8 on four-word shingles."""
    return group_near_duplicates(
        read_corpus_table(spark, tables, "documents"), MinHashConfig(shingle_words=4)
    )


def language_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the language of every document, training on the labels of three quarters of them."""
    documents = read_corpus_table(spark, tables, "documents")
    predictions = identify_languages(
        documents.select("doc_id", "text"),
        fit_references(documents.filter(~held_out(4))),
    )
    return predictions.select("doc_id", held_out(4), "lang_pred", "score")
