"""Topic modelling with latent Dirichlet allocation (LDA)."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, lit, unwrap_udt, when

from gristline.functions.arrays import argmax
from gristline.jobs.corpus.preparation import VOCABULARY_LIMITS, load_terms
from gristline.ml.text_models import Vocabulary
from gristline.ml.topics import fit_topics
from gristline.plans.bounds import literal_table
from gristline.plans.lineage import checkpoint_rows

WORDS_PER_TOPIC = 10
_TOP_TERMS_SCHEMA = "topic int, rank int, term string, weight double"


def _count_terms(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    n_terms = aggregate(
        unwrap_udt("counts")["values"], lit(0.0), lambda total, count: total + count
    )
    term_counts = checkpoint_rows(
        vocabulary.counter().transform(documents).select("doc_id", "counts")
    )
    return term_counts.withColumn("n_terms", n_terms.cast("bigint"))


def document_topics(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's ten-topic distribution and dominant topic; both are null if it has no vocabulary terms."""
    documents = load_terms(spark, tables)
    vocabulary = Vocabulary.fit(documents, VOCABULARY_LIMITS)
    if not vocabulary.terms:
        null_topic_mix = "CAST(NULL AS array<double>) AS topic_mix"
        return documents.selectExpr(
            "doc_id", "0L AS n_terms", "int(NULL) AS topic", null_topic_mix
        )
    term_counts = _count_terms(documents, vocabulary)
    model = fit_topics(term_counts, len(vocabulary.terms), topics=10)
    doc_topics = term_counts.withColumn(
        "topic_mix", when(col("n_terms") > 0, model.topic_mix("counts"))
    )
    return doc_topics.select(
        "doc_id", "n_terms", argmax("topic_mix").alias("topic"), "topic_mix"
    )


def topic_top_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten highest-weighted terms for each of thirty topics."""
    documents = load_terms(spark, tables)
    vocabulary = Vocabulary.fit(documents, VOCABULARY_LIMITS)
    if not vocabulary.terms:
        return literal_table(spark, [], _TOP_TERMS_SCHEMA)
    model = fit_topics(
        _count_terms(documents, vocabulary), len(vocabulary.terms), topics=30
    )
    top_terms = [
        (topic, rank, vocabulary.terms[term_index], weights[term_index])
        for topic, weights in enumerate(model.term_shares)
        for rank, term_index in enumerate(
            np.argsort(-weights, kind="stable")[:WORDS_PER_TOPIC], 1
        )
    ]
    return literal_table(spark, top_terms, _TOP_TERMS_SCHEMA)
