"""Tests that streams match batch results regardless of arrival order, batching and restarts."""

import os
import random
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, sequence, transform
from pyspark.sql.streaming import StreamingQuery

from askcast.functions.utc import utc_day
from askcast.models import network
from askcast.models.neural import NeuralModel
from askcast.models.word_vectors import WordVectorEncoder
from askcast.operators.examples import to_examples
from askcast.operators.quarantine import accepted, quarantined
from askcast.plans.ingest import current_questions
from askcast.plans.serving import read_answers, read_responses, serve
from askcast.queries import streams
from askcast.queries.ingest import PAGE_COUNTS_SQL
from askcast.queries.serving import RESPONSES_SQL
from askcast.scoring.evaluation import accuracy_by
from askcast.scoring.requests import score_deliveries
from askcast.sources.folders import materialize
from askcast.sources.keyed_table import KeyedTable
from askcast.sources.tables import QUESTIONS, REQUESTS, RESPONSES, Table
from askcast.streaming import ingest, serving
from tests import brute_force, odd_tables
from tests.comparison import assert_same_table, get_physical_plan, run_sql
from tests.failures import stopped_at
from tests.rows import (
    STOP_LIST,
    VOCABULARY,
    to_dataframe,
    item,
    random_model,
    make_response_payload,
    make_request,
    response,
    write_file,
)

# The current model in the edge-case test data.
MODEL = random_model(9)

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


@dataclass(frozen=True)
class StreamingJob:
    table: Table
    start: Callable[[DataFrame, str], StreamingQuery]
    read: Callable[[SparkSession, str], DataFrame]
    statement: str


JOBS = {
    "responses": StreamingJob(
        REQUESTS,
        lambda df, output: serving.start_serving(df, MODEL, output),
        read_responses,
        RESPONSES_SQL,
    ),
    "hours": StreamingJob(
        REQUESTS,
        lambda df, output: serving.start_hourly_monitor(df, MODEL, output),
        lambda spark, output: serving.hourly_monitor_table(spark, output).read(),
        streams.HOURLY_PREDICTIONS_SQL,
    ),
    "accuracy": StreamingJob(
        QUESTIONS,
        lambda df, output: serving.start_daily_accuracy(df, MODEL, output),
        lambda spark, output: serving.daily_accuracy(spark, output).read(),
        streams.DAILY_ACCURACY_SQL,
    ),
    "examples": StreamingJob(
        RESPONSES,
        ingest.start_examples,
        lambda spark, output: accepted(ingest.read_examples(spark, output)),
        streams.LANDED_EXAMPLES_SQL,
    ),
    "pages": StreamingJob(
        RESPONSES,
        ingest.start_ingest_counts,
        ingest.read_ingest_counts,
        PAGE_COUNTS_SQL,
    ),
    "questions": StreamingJob(
        QUESTIONS,
        ingest.start_current_questions,
        lambda spark, output: current_questions(spark, output).read(),
        streams.LATEST_QUESTIONS_SQL,
    ),
    "weights": StreamingJob(
        QUESTIONS,
        lambda df, output: ingest.start_term_weights(df, STOP_LIST, output),
        lambda spark, output: ingest.term_weights(spark, output).read(),
        streams.RUNNING_TERM_WEIGHTS_SQL,
    ),
}


@pytest.fixture
def land(spark, tmp_path, output):
    """Return a helper that writes rows to a new landing file and runs a job to completion."""
    landing_dir = tmp_path / "landing"

    def write_and_run(job: StreamingJob, rows: list[dict]) -> StreamingQuery:
        write_file(
            landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet", job.table, rows
        )
        query = job.start(job.table.read_stream(spark, str(landing_dir)), output)
        query.awaitTermination()
        return query

    return write_and_run


def delete_checkpoint_commit(output: str, batch: int) -> None:
    """Delete a batch's commit log entry to simulate a crash between sink write and commit."""
    (commits_dir,) = Path(output).glob("*/_checkpoint/commits")
    (commits_dir / str(batch)).unlink()
    (commits_dir / f".{batch}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_out_of_order_stream_matches_batch_after_replay(
    spark, odd_data, output, land, job
):
    rows = brute_force.read_rows(odd_data, job.table)
    random.Random(0).shuffle(rows)
    land(job, rows[0::3])
    land(job, rows[1::3])
    delete_checkpoint_commit(output, batch=1)
    land(job, rows[2::3])
    expected = run_sql(job.statement, odd_data)
    assert_same_table(job.read(spark, output).select(expected.column_names), expected)


def test_batch_is_counted_exactly_once_after_write_failure(
    spark, odd_data, output, land
):
    job = JOBS["accuracy"]
    rows = odd_tables.questions()
    land(job, rows[:30])
    with stopped_at(KeyedTable, "_commit"):
        land(job, rows[30:70])
    land(job, rows[70:])
    assert_same_table(job.read(spark, output), run_sql(job.statement, odd_data))


def test_small_state_uses_few_partitions_and_preserves_session_config(
    spark, output, land, configure
):
    configure("spark.sql.shuffle.partitions", "5000")
    land(JOBS["weights"], odd_tables.questions())
    assert len(list(Path(output).glob("*/_checkpoint/state/0/[0-9]*"))) == 16
    assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"


@pytest.mark.parametrize("name", ["hours", "pages"])
def test_unbounded_state_uses_rocksdb_and_preserves_session_config(
    spark, odd_data, output, land, name
):
    land(JOBS[name], brute_force.read_rows(odd_data, JOBS[name].table))
    assert any(Path(output).rglob("*.changelog")) and not any(
        Path(output).rglob("*.delta")
    )
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None


def test_user_configured_state_store_provider_is_used(spark, output, land, configure):
    configure(STATE_STORE_PROVIDER_KEY, spark.conf.get(STATE_STORE_PROVIDER_KEY))
    land(JOBS["hours"], odd_tables.requests())
    assert any(Path(output).rglob("*.delta"))


@pytest.fixture(scope="module")
def large_model(spark):
    """Return a synthetic neural model whose word vectors are too large to broadcast."""

    def generate_weight(dimension):
        return (F.hash("word", dimension) / 2**31).cast("float")

    word = coalesce(get(lit(list(VOCABULARY)), col("id").cast("int")), F.hex("id"))
    embedding = transform(sequence(lit(1), lit(512)), generate_weight).alias(
        "embedding"
    )
    vectors_df = (
        spark.range(40_000).select(word.alias("word")).select("word", embedding)
    )
    parameters = network.initial_parameters(512, 4, np.random.default_rng(0))
    return NeuralModel(
        WordVectorEncoder(materialize(vectors_df)), parameters.astype(float), []
    )


def test_serving_supports_word_vectors_too_large_to_broadcast(
    spark, output, tmp_path, land, large_model
):
    model = large_model
    paths_before = set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir())

    job = StreamingJob(
        REQUESTS,
        lambda df, path: serving.start_serving(df, model, path),
        read_answers,
        "",
    )
    rows = odd_tables.requests() + [
        make_request(100 + i, word) for i, word in enumerate(VOCABULARY)
    ]
    land(job, rows[::2])
    delete_checkpoint_commit(output, batch=0)
    land(job, rows[1::2])
    assert "Join" in get_physical_plan(
        model.score(to_dataframe(spark, REQUESTS, rows), "payload")
    )
    expected_df = serve(
        to_dataframe(spark, REQUESTS, rows), model, str(tmp_path / "batch")
    )
    assert_same_table(read_responses(spark, output), expected_df)
    assert expected_df.select("probability").distinct().count() > len(VOCABULARY)
    assert set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir()) == paths_before


def test_hourly_monitor_resumes_with_word_vectors_too_large_to_broadcast(
    spark, output, land, large_model
):
    def make_job(model):
        def start_query(df, output):
            return serving.start_hourly_monitor(df, model, output)

        return replace(JOBS["hours"], start=start_query)

    paths_before = set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir())
    rows = [
        make_request(i, VOCABULARY[i % len(VOCABULARY)], hours=i % 3) for i in range(30)
    ]
    land(make_job(MODEL), rows[:10])
    land(make_job(large_model), rows[5:20] * 2)
    delete_checkpoint_commit(output, batch=1)
    land(make_job(large_model), rows[15:])

    probabilities_by_hour = defaultdict(list)
    for model, model_rows in ((MODEL, rows[:10]), (large_model, rows[10:])):
        for row in score_deliveries(
            to_dataframe(spark, REQUESTS, model_rows), model
        ).collect():
            probabilities_by_hour[row.request_id % 3].append(row.probability)
    hourly_metrics = sorted(JOBS["hours"].read(spark, output).collect())
    assert [(row.requests, row.invalid) for row in hourly_metrics] == [(10, 0)] * 3
    for hour, row in enumerate(hourly_metrics):
        assert row.predicted_answered == sum(
            p > 0.5 for p in probabilities_by_hour[hour]
        )
        assert row.mean_probability == pytest.approx(
            np.mean(probabilities_by_hour[hour])
        )
    assert set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir()) == paths_before


def test_daily_accuracy_supports_word_vectors_too_large_to_broadcast(
    spark, output, land, large_model
):
    def start_query(df, output):
        return serving.start_daily_accuracy(df, large_model, output)

    job = replace(JOBS["accuracy"], start=start_query)
    rows = odd_tables.questions()
    land(job, rows[::2])
    delete_checkpoint_commit(output, batch=0)
    land(job, rows[1::2])
    fetch_day = utc_day("fetched_at").alias("fetch_day")
    scored_df = large_model.score(
        to_examples(to_dataframe(spark, QUESTIONS, rows), fetch_day, "search_tag")
    )
    expected_df = accuracy_by(scored_df, "fetch_day", "search_tag").drop("correct")
    assert_same_table(job.read(spark, output), expected_df)


def test_page_counts_require_previous_page_and_can_be_retracted(spark, output, land):
    def ingest_page(response_id, page, items, **payload_options):
        payload = make_response_payload([item(1)] * items, **payload_options)
        land(JOBS["pages"], [response(response_id, payload, feed_id=1, page=page)])
        return sorted(
            row[1:] for row in ingest.read_ingest_counts(spark, output).collect()
        )

    assert ingest_page(10, page=2, items=5) == []
    assert ingest_page(20, page=1, items=3) == [(1, 20, 3, 3), (2, 10, 5, 8)]
    assert ingest_page(15, page=1, items=9, has_more=False) == [
        (1, 20, 3, 3),
        (2, 10, 5, 8),
    ]
    assert ingest_page(30, page=1, items=9, quota=0) == []
    assert ingest_page(40, page=1, items=1) == [(1, 40, 1, 1), (2, 10, 5, 6)]


def test_stream_and_batch_quarantine_the_same_requests(spark, output, tmp_path, land):
    rows = odd_tables.requests()
    batch_output = str(tmp_path / "batch")
    land(JOBS["responses"], rows)
    serve(to_dataframe(spark, REQUESTS, rows), MODEL, batch_output)
    assert_same_table(read_answers(spark, output), read_answers(spark, batch_output))
    quarantined_rows = (
        quarantined(read_answers(spark, output))
        .select("request_id", "payload")
        .collect()
    )
    invalid_rows = [row for row in rows if row["request_id"] in (0, *range(50, 70))]
    assert dict(quarantined_rows) == {
        row["request_id"]: row["payload"] for row in invalid_rows
    }
    assert len(quarantined_rows) == len(invalid_rows)
    stream_df = REQUESTS.read_stream(spark, str(tmp_path / "landing"))
    with pytest.raises(ValueError, match="a batch job's responses"):
        serving.start_serving(stream_df, MODEL, batch_output)


def test_running_stream_processes_old_files_and_batch_cannot_overwrite_its_output(
    spark, output, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    stream_df = REQUESTS.read_stream(spark, str(landing_dir))
    query = serving.start_serving(stream_df, MODEL, output, every="1 second")
    try:
        for file_number, mtime in enumerate((1_600_000_000, 1_000_000_000), start=1):
            staging_path = write_file(
                tmp_path / "next.parquet", REQUESTS, [make_request(file_number, "text")]
            )
            os.utime(staging_path, (mtime, mtime))
            Path(staging_path).rename(landing_dir / f"{file_number}.parquet")
            query.processAllAvailable()
            assert read_responses(spark, output).count() == file_number
    finally:
        query.stop()
    with pytest.raises(ValueError, match="responses of a stream"):
        serve(REQUESTS.read(spark, str(landing_dir)), MODEL, output)


def test_hourly_monitor_evicts_expired_deduplication_state(spark, output, land):
    def start_query(df, output):
        return serving.start_hourly_monitor(df, MODEL, output, forget_after="1 day")

    job = StreamingJob(REQUESTS, start_query, JOBS["hours"].read, "")
    land(job, [make_request(1, "a"), make_request(2, "b"), make_request(1, "a")])
    query = land(job, [make_request(2, "b"), make_request(3, "c", hours=100)])
    assert sorted(row.requests for row in job.read(spark, output).collect()) == [1, 2]
    state_row_counts = {
        op.operatorName: op.numRowsTotal for op in query.lastProgress.stateOperators
    }
    assert state_row_counts["dedupe"] == 1
