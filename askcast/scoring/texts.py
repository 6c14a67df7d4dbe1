"""Batch scoring of raw text and fetched questions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, avg, col, concat, count, count_if, size, when

from askcast.functions.html import clean_html
from askcast.functions.text import stems
from askcast.models.classifier import Classifier
from askcast.models.logistic import LogisticModel
from askcast.operators.examples import clean_bodies, has_text, question_text
from askcast.operators.features import hash_stems
from askcast.operators.questions import get_latest_questions
from askcast.operators.relational import with_column_no_pushdown, top_per_group


def score_texts(df: DataFrame, model: LogisticModel, text_col: str) -> DataFrame:
    """Clean and score all text in ``text_col``, adding ``stem_count, probability, prediction``."""
    stemmed_df = df.withColumn(
        "stems", stems(clean_html(col(text_col)), model.stop_words)
    )
    counted_df = stemmed_df.withColumn("stem_count", size("stems").cast("bigint"))
    features_df = hash_stems(counted_df, col("stems"), model.buckets)
    return model.score_terms(features_df).drop("stems", "terms")


def rank_least_likely_answered(
    questions: DataFrame, model: Classifier, k: int = 10
) -> DataFrame:
    """Return the ``k`` unanswered questions least likely to be answered, per search tag."""
    is_unanswered = ~col("is_answered")
    # Answered rows are only needed to exclude their question, so null their text before shuffling.
    text_cols = [
        when(is_unanswered, col(name)).alias(name) for name in ("title", "body")
    ]
    unanswered_df = get_latest_questions(questions, *text_cols).where(has_text())
    scored_df = model.score(clean_bodies(unanswered_df), question_text())
    scored_df = scored_df.select("search_tag", "question_id", "probability")
    order_by = [asc("probability"), asc("question_id")]
    ranked_df = top_per_group(scored_df, ["search_tag"], order_by, k, "risk_rank")
    return ranked_df.select("search_tag", "risk_rank", "question_id", "probability")


def measure_title_cleaning_skew(questions: DataFrame, model: Classifier) -> DataFrame:
    """Measure training-serving skew per search tag, caused by cleaning titles only in serving."""
    texts_df = clean_bodies(questions.where(has_text()))
    texts_df = with_column_no_pushdown(
        texts_df, "served", clean_html(concat("title", "body"))
    )
    # Most texts are identical in training and serving; null those to avoid stemming them twice.
    changed_text = when(col("served") != question_text(), col("served")).alias("served")
    training_scores_df = model.score(
        texts_df.select("search_tag", question_text(), changed_text)
    ).withColumnsRenamed(
        {"probability": "training_probability", "prediction": "training_prediction"}
    )
    comparison_df = model.score(training_scores_df, "served")

    text_differs = col("served").isNotNull()
    prediction_differs = text_differs & (
        col("prediction") != col("training_prediction")
    )
    serving_probability = when(text_differs, col("probability")).otherwise(
        col("training_probability")
    )
    return comparison_df.groupBy("search_tag").agg(
        count("*").alias("n"),
        count_if(text_differs).alias("text_differs"),
        count_if(prediction_differs).alias("prediction_differs"),
        avg("training_probability").alias("mean_training_probability"),
        avg(serving_probability).alias("mean_serving_probability"),
    )
