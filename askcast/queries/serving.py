"""Queries that score requests and raw texts with the saved models."""

from pyspark.sql import DataFrame, SparkSession

from askcast.operators.quarantine import accepted
from askcast.plans.serving import audit_requests, export_predictions, serve
from askcast.queries import sql_parts as sql
from askcast.scoring import requests, texts
from askcast.scoring.history import ModelHistory, load_current_model
from askcast.sources.folders import new_folder
from askcast.sources.tables import DOCUMENTS, QUESTIONS, REQUESTS

_VALID_DELIVERIES_SQL = f"""
SELECT *, {sql.clean_text("question")} AS text FROM deliveries WHERE question IS NOT NULL"""
_VALID_REQUESTS_SQL = f"SELECT DISTINCT * FROM ({_VALID_DELIVERIES_SQL})"


def scan_requests(spark: SparkSession, data_folder: str) -> DataFrame:
    """Extract the text of each request delivery. Invalid ones are quarantined and have null text."""
    audited = audit_requests(
        REQUESTS.load(spark, data_folder), new_folder(spark, "requests")
    )
    return audited.select("request_id", "received_at", "valid", "question")


REQUEST_TEXTS_SQL = f"""
WITH {sql.DELIVERIES_CTE}
SELECT request_id, received_at, question IS NOT NULL AS valid, question FROM deliveries
"""


def score_requests(spark: SparkSession, data_folder: str) -> DataFrame:
    """Score each valid request delivery with the current model and return the stored responses."""
    model = load_current_model(spark, data_folder)
    return serve(
        REQUESTS.load_spread(spark, data_folder), model, new_folder(spark, "responses")
    )


RESPONSES_SQL = f"""
WITH {sql.DELIVERIES_CTE}, {sql.scoring_ctes(_VALID_DELIVERIES_SQL)}
SELECT request_id, probability, prediction, '{{"prediction":"' || prediction || '"}}' AS response
FROM scored
"""


def write_predictions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Export the current model's predictions for valid deliveries as JSON Lines and return them."""
    model = load_current_model(spark, data_folder)
    predictions = accepted(
        requests.answer_requests(REQUESTS.load_spread(spark, data_folder), model)
    )
    return export_predictions(predictions, new_folder(spark, "predictions"))


PREDICTION_TEXTS_SQL = f"""
SELECT request_id, prediction::VARCHAR AS prediction FROM ({RESPONSES_SQL})
"""


def score_requests_as_of(spark: SparkSession, data_folder: str) -> DataFrame:
    """Score each historical request with the model that was active when it was received."""
    return ModelHistory.load(spark, data_folder).replay(
        REQUESTS.load_spread(spark, data_folder)
    )


REPLAYED_REQUESTS_SQL = f"""
WITH {sql.DELIVERIES_CTE}, {sql.scoring_ctes(_VALID_REQUESTS_SQL, "FROM saved_models")},
assigned AS (
    SELECT request_id, (
        SELECT first(model_id ORDER BY saved_at DESC, model_id DESC)
        FROM saved_models WHERE saved_at <= received_at
    ) AS model_id
    FROM docs
)
SELECT request_id, model_id, probability, prediction
FROM assigned LEFT JOIN scored USING (request_id, model_id)
"""


def explain_predictions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the three stems per request that contribute most to the current model's prediction."""
    model = load_current_model(spark, data_folder)
    return requests.top_contributing_stems(REQUESTS.load(spark, data_folder), model)


STRONGEST_STEMS_SQL = f"""
WITH {sql.DELIVERIES_CTE}, {sql.scoring_ctes(_VALID_REQUESTS_SQL)}
SELECT request_id,
       row_number() OVER (PARTITION BY doc ORDER BY abs(contribution) DESC, stem)::INTEGER
           AS stem_rank,
       stem, contribution
FROM (
    SELECT doc, stem, count(*) * term_weight * coefficient AS contribution
    FROM stems JOIN parameters USING (bucket) GROUP BY doc, stem, term_weight, coefficient
) JOIN docs USING (doc)
WHERE contribution <> 0
QUALIFY stem_rank <= 3
"""


def approx_probability_quantiles(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute approximate daily quantiles of predicted probabilities to detect drift in requests."""
    model = load_current_model(spark, data_folder)
    return requests.daily_probability_quantiles(
        REQUESTS.load_spread(spark, data_folder), model
    )


def score_raw_text(spark: SparkSession, data_folder: str) -> DataFrame:
    """Clean the full text of each row in ``documents`` and score it with the current model."""
    documents = DOCUMENTS.load_spread(spark, data_folder)
    scored = texts.score_texts(
        documents, load_current_model(spark, data_folder), "text"
    )
    return scored.select("doc_id", "stem_count", "probability", "prediction")


DOCUMENT_SCORES_SQL = f"""
WITH {sql.scoring_ctes(f"SELECT doc_id, {sql.clean_text('documents.text')} AS text FROM documents")}
SELECT doc_id, coalesce(n, 0) AS stem_count, probability, prediction
FROM scored LEFT JOIN (SELECT doc, count(*) AS n FROM stems GROUP BY ALL) USING (doc)
"""


def rank_unanswered_questions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the ten unanswered questions per search tag that are least likely to get an answer."""
    model = load_current_model(spark, data_folder)
    return texts.rank_least_likely_answered(QUESTIONS.load(spark, data_folder), model)


RISKIEST_QUESTIONS_SQL = f"""
WITH {sql.LATEST_QUESTIONS_CTE},
still_open AS (
    SELECT question_id, search_tag, title || {sql.clean_text("body")} AS text
    FROM latest WHERE NOT is_answered AND title IS NOT NULL AND body IS NOT NULL
),
{sql.scoring_ctes("FROM still_open")}
SELECT search_tag,
       row_number() OVER (PARTITION BY search_tag ORDER BY probability, question_id)::INTEGER
           AS risk_rank,
       question_id, probability
FROM scored QUALIFY risk_rank <= 10
"""
