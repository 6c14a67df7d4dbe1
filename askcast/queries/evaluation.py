"""Queries that evaluate the saved models."""

from pyspark.sql import DataFrame, SparkSession

from askcast.operators.examples import to_examples
from askcast.plans.serving import evaluate_current_model
from askcast.plans.training import LOGISTIC
from askcast.queries import sql_parts as sql
from askcast.scoring.evaluation import (
    accuracy_by,
    confusion_matrix_by_tag,
    estimate_accuracy,
    ranking_metrics_with_overall,
)
from askcast.scoring.history import ModelHistory, load_current_model
from askcast.scoring.texts import measure_title_cleaning_skew
from askcast.sources import outputs
from askcast.sources.folders import new_folder
from askcast.sources.tables import EXAMPLES, QUESTIONS

_STORED_EXAMPLES_SQL = "SELECT *, question AS text FROM labelled_examples"


def accuracy(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the current model's accuracy over all stored examples."""
    scored = load_current_model(spark, data_folder).score(
        EXAMPLES.load_spread(spark, data_folder)
    )
    return accuracy_by(scored).select("n", "correct", "accuracy")


OVERALL_ACCURACY_SQL = f"""
WITH {sql.scoring_ctes(_STORED_EXAMPLES_SQL)}
SELECT count(*) AS n, count(*) FILTER (prediction = outcome) AS correct,
       avg((prediction = outcome)::INTEGER) AS accuracy
FROM scored
"""


def write_metrics(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write the current model's per-split counts and accuracy as JSON Lines and read them back."""
    scored = load_current_model(spark, data_folder).score(
        EXAMPLES.load_spread(spark, data_folder)
    )
    metrics = accuracy_by(scored, "split")
    return outputs.write_metrics(metrics, new_folder(spark, "metrics"), LOGISTIC)


SPLIT_METRICS_SQL = f"""
WITH {sql.scoring_ctes(_STORED_EXAMPLES_SQL)}
SELECT split, count(*) AS n, sum(outcome)::BIGINT AS answered,
       sum(prediction)::BIGINT AS predicted_answered,
       count(*) FILTER (prediction = outcome) AS correct, correct / n AS accuracy
FROM scored GROUP BY split
"""


def accuracy_by_split(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write the current model's per-split and overall accuracy under its id and read it back."""
    splits = EXAMPLES.load_spread(spark, data_folder)
    history = ModelHistory.load(spark, data_folder)
    return evaluate_current_model(splits, history, new_folder(spark, "metrics"))


SPLIT_ACCURACY_SQL = f"""
WITH {sql.scoring_ctes(_STORED_EXAMPLES_SQL)}
SELECT coalesce(split, 'all') AS split, (SELECT max(model_id) FROM saved_models) AS model_id,
       count(*) AS n, count(*) FILTER (prediction = outcome) AS correct,
       avg((prediction = outcome)::INTEGER) AS accuracy
FROM scored GROUP BY ROLLUP (scored.split)
"""


def ranking_quality(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the current model's ROC AUC and average precision, per split and overall."""
    model = load_current_model(spark, data_folder)
    features = model.featured(EXAMPLES.load_spread(spark, data_folder))
    return ranking_metrics_with_overall(features, model.margin())


RANKING_QUALITY_SQL = f"""
WITH {sql.scoring_ctes(_STORED_EXAMPLES_SQL)},
ranked AS (
    SELECT *, avg(outcome) OVER (PARTITION BY split ORDER BY z DESC) AS precision,
           (rank() OVER rising + count(*) OVER rising) / 2 AS middle_rank
    FROM (SELECT unnest([split, 'all']) AS split, outcome, z FROM scored)
    WINDOW rising AS (PARTITION BY split ORDER BY z)
    UNION ALL BY NAME SELECT 'all' AS split
)
SELECT split, count(outcome) AS n, count(*) FILTER (outcome = 1) AS answered,
       (sum(middle_rank * outcome) - answered * (answered + 1) / 2)
           / nullif(answered * (n - answered), 0) AS roc_auc,
       avg(precision) FILTER (outcome = 1) AS average_precision
FROM ranked GROUP BY split
"""


def approx_accuracy(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate the current model's accuracy from a random sample of about 10,000 rows per split."""
    examples = EXAMPLES.load_spread(spark, data_folder)
    return estimate_accuracy(examples, load_current_model(spark, data_folder))


SAMPLED_ACCURACY_SQL = f"""
WITH drawn AS (
    SELECT *, question AS text, count(*) OVER (PARTITION BY split) AS n FROM labelled_examples
    QUALIFY {sql.random_fraction("sample-42", "example_id")} * n < 10000
),
{sql.scoring_ctes("FROM drawn")}
SELECT split, n, count(*) AS sampled, avg((prediction = outcome)::INTEGER) AS accuracy
FROM scored GROUP BY ALL
"""


def accuracy_by_tag(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the current model's confusion matrix and accuracy for each question tag."""
    examples = to_examples(QUESTIONS.load_spread(spark, data_folder), "tags")
    return confusion_matrix_by_tag(
        load_current_model(spark, data_folder).score(examples)
    )


TAG_CONFUSION_SQL = f"""
WITH {sql.examples_ctes("questions")},
{sql.scoring_ctes("SELECT tags, outcome, question AS text FROM examples")}
SELECT tag, count(*) AS n,
       count(*) FILTER (prediction = 1 AND outcome = 1) AS true_positive,
       count(*) FILTER (prediction = 1 AND outcome = 0) AS false_positive,
       count(*) FILTER (prediction = 0 AND outcome = 1) AS false_negative,
       count(*) FILTER (prediction = 0 AND outcome = 0) AS true_negative,
       (true_positive + true_negative) / n AS accuracy
FROM (SELECT *, unnest(list_distinct(tags)) AS tag FROM scored) GROUP BY tag
"""


def backtest_saved_models(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each saved model's per-split accuracy and prediction changes from the prior model."""
    return ModelHistory.load(spark, data_folder).backtest(
        EXAMPLES.load_spread(spark, data_folder)
    )


BACKTEST_SQL = f"""
WITH {sql.scoring_ctes(_STORED_EXAMPLES_SQL, "FROM saved_models")}
SELECT model_id, split, count(*) AS n, avg((prediction = outcome)::INTEGER) AS accuracy,
       sum((prediction <> earlier)::INTEGER)::BIGINT AS changed
FROM (SELECT *, lag(prediction) OVER (PARTITION BY doc ORDER BY model_id) AS earlier FROM scored)
GROUP BY ALL
"""


def serving_text_mismatch(spark: SparkSession, data_folder: str) -> DataFrame:
    """Measure the training-serving skew caused by cleaning titles only at serving time."""
    questions = QUESTIONS.load_spread(spark, data_folder)
    return measure_title_cleaning_skew(
        questions, load_current_model(spark, data_folder)
    )


TEXT_MISMATCH_SQL = f"""
WITH both_ways AS MATERIALIZED (
    SELECT row_number() OVER () AS fetch_number, search_tag,
           title || {sql.clean_text("body")} AS training, {sql.clean_text("title || body")} AS serving
    FROM questions WHERE title IS NOT NULL AND body IS NOT NULL
),
{sql.scoring_ctes("FROM both_ways UNPIVOT (text FOR way IN (training, serving))")}
SELECT search_tag, count(*) AS n, count(*) FILTER (t.text <> s.text) AS text_differs,
       count(*) FILTER (t.prediction <> s.prediction) AS prediction_differs,
       avg(t.probability) AS mean_training_probability,
       avg(s.probability) AS mean_serving_probability
FROM scored t JOIN scored s USING (fetch_number, search_tag)
WHERE t.way = 'training' AND s.way = 'serving'
GROUP BY ALL
"""
