"""Queries that replay a table through a streaming job and return the job's stored output."""

from pyspark.sql import DataFrame, SparkSession

from askcast.operators.quarantine import accepted
from askcast.plans.ingest import current_questions
from askcast.plans.serving import read_responses
from askcast.queries import sql_parts as sql
from askcast.scoring.history import load_current_model
from askcast.sources.folders import new_folder
from askcast.sources.splits import EXAMPLE_COLUMNS
from askcast.sources.tables import QUESTIONS, REQUESTS, RESPONSES, load_stop_list
from askcast.streaming import ingest, serving


def score_stream(spark: SparkSession, data_folder: str) -> DataFrame:
    """Score the valid deliveries in the request stream with the current model and return the responses."""
    requests = REQUESTS.load_stream(spark, data_folder)
    output_path = new_folder(spark, "stream")
    serving.start_serving(
        requests, load_current_model(spark, data_folder), output_path
    ).awaitTermination()
    return read_responses(spark, output_path)


def stream_prepare_examples(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build cleaned, labelled examples from the response stream."""
    responses = RESPONSES.load_stream(spark, data_folder)
    output_path = new_folder(spark, "stream")
    ingest.start_examples(responses, output_path).awaitTermination()
    examples = accepted(ingest.read_examples(spark, output_path))
    return examples.select("response_id", "item_position", *EXAMPLE_COLUMNS)


LANDED_EXAMPLES_SQL = f"""
WITH {sql.LANDED_CTES}, {sql.examples_ctes("landed_items")}
SELECT response_id, item_position, question_id, question, outcome FROM examples
"""


def stream_ingest_counts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Incrementally compute each feed's kept pages and running totals from the response stream."""
    responses = RESPONSES.load_stream(spark, data_folder)
    output_path = new_folder(spark, "stream")
    ingest.start_ingest_counts(responses, output_path).awaitTermination()
    return ingest.read_ingest_counts(spark, output_path)


def stream_latest_questions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Maintain the latest record for each question from the stream of fetched rows."""
    questions = QUESTIONS.load_stream(spark, data_folder)
    output_path = new_folder(spark, "stream")
    ingest.start_current_questions(questions, output_path).awaitTermination()
    return current_questions(spark, output_path).read(
        "search_tag", "fetched_at", "title", "body", "is_answered", "last_activity_date"
    )


LATEST_QUESTIONS_SQL = f"WITH {sql.LATEST_QUESTIONS_CTE} SELECT * EXCLUDE (tags, creation_date) FROM latest"


def stream_idf(spark: SparkSession, data_folder: str) -> DataFrame:
    """Incrementally compute each term bucket's IDF weight from the stream of fetched rows."""
    questions = QUESTIONS.load_stream(spark, data_folder)
    output_path = new_folder(spark, "stream")
    stop_words = load_stop_list(spark, data_folder)
    ingest.start_term_weights(questions, stop_words, output_path).awaitTermination()
    return ingest.term_weights(spark, output_path).read()


RUNNING_TERM_WEIGHTS_SQL = f"""
WITH {sql.examples_ctes("questions")}, {sql.stemming_ctes("SELECT question AS text FROM examples")},
{sql.idf_cte("docs")}
FROM weights
"""


def stream_hourly_predictions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Aggregate the request stream into hourly totals, invalid counts and prediction metrics."""
    requests = REQUESTS.load_stream(spark, data_folder)
    output_path = new_folder(spark, "stream")
    model = load_current_model(spark, data_folder)
    serving.start_hourly_monitor(requests, model, output_path).awaitTermination()
    return serving.hourly_monitor_table(spark, output_path).read()


HOURLY_PREDICTIONS_SQL = f"""
WITH {sql.DELIVERIES_CTE},
{sql.scoring_ctes(f"SELECT DISTINCT *, {sql.clean_text('question')} AS text FROM deliveries")}
SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, count(*) AS requests,
       count(*) - count(text) AS invalid,
       count(text) FILTER (prediction = 1) AS predicted_answered,
       avg(probability) FILTER (text IS NOT NULL) AS mean_probability
FROM scored GROUP BY ALL
"""


def stream_daily_accuracy(spark: SparkSession, data_folder: str) -> DataFrame:
    """Track the current model's accuracy per day and search tag on the stream of fetched rows."""
    questions = QUESTIONS.load_stream(spark, data_folder)
    output_path = new_folder(spark, "stream")
    model = load_current_model(spark, data_folder)
    serving.start_daily_accuracy(questions, model, output_path).awaitTermination()
    return serving.daily_accuracy(spark, output_path).read()


DAILY_ACCURACY_SQL = f"""
WITH {sql.examples_ctes("questions")},
{sql.scoring_ctes("SELECT fetched_at, search_tag, outcome, question AS text FROM examples")}
SELECT {sql.to_utc("fetched_at")}::DATE AS fetch_day, search_tag, count(*) AS n,
       sum(outcome)::BIGINT AS answered, sum(prediction)::BIGINT AS predicted_answered,
       avg((prediction = outcome)::INTEGER) AS accuracy
FROM scored GROUP BY ALL
"""
