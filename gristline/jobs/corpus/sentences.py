"""Rule-based sentence labelling and a classifier trained on those labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from gristline.functions.strings import word_count
from gristline.jobs.corpus.preparation import load_texts
from gristline.ml.estimators import class_label
from gristline.ml.sparse_svm import with_svm_prediction
from gristline.ml.text_models import TermTable
from gristline.operators.charts import box_plot_summary
from gristline.operators.cleaning import training_rows
from gristline.operators.metrics import classification_report
from gristline.operators.sampling import with_holdout
from gristline.operators.text import label_by_rules, split_sentences, terms
from gristline.plans.lineage import checkpoint_rows
from gristline.reporting import report

# Regex pattern for each label. If both match, the later rule takes precedence.
LABEL_RULES = {1: "with|from", 2: "that|this"}
TEST_FRACTION = 0.33
REG_PARAM = 0.001


def sentence_rule_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Return each sentence with its word count, rule match flags and label."""
    return split_sentences(load_texts(spark, tables)).withColumns(
        {
            "n_words": word_count("sentence"),
            "has_first": col("sentence").rlike(LABEL_RULES[1]),
            "has_second": col("sentence").rlike(LABEL_RULES[2]),
            "label": label_by_rules("sentence", LABEL_RULES),
        }
    )


def sentence_length_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Compute box plot statistics of sentence word count by label, to check whether length alone predicts the label."""
    return box_plot_summary(sentence_rule_labels(spark, tables), "n_words", ["label"])


def sentence_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Train a linear SVM on TF-IDF vectors and return a prediction for each labelled sentence."""
    key_cols = ["doc_id", "sentence_no"]
    labelled = with_holdout(
        sentence_rule_labels(spark, tables).filter("label > 0"), key_cols, TEST_FRACTION
    )
    sentences = checkpoint_rows(
        labelled.select(
            *key_cols,
            "is_test",
            class_label(expr("label - 1")),
            terms("sentence").alias("terms")
        )
    )
    vocabulary = TermTable.fit(training_rows(sentences))
    vectors = vocabulary.vectors(sentences)
    scored = with_svm_prediction(
        vectors.filter("NOT is_test"), vectors, vocabulary.width, REG_PARAM
    )
    predictions = checkpoint_rows(
        scored.selectExpr(
            *key_cols,
            "int(label + 1) AS label",
            "is_test",
            "int(prediction + 1) AS prediction"
        )
    )
    report(
        "Sentence classifier on the test rows",
        classification_report(predictions.filter("is_test"), "label", "prediction"),
    )
    return predictions
