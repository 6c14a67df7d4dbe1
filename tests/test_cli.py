"""End-to-end CLI tests that run each job, chaining outputs into downstream jobs."""

import json
import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.ml import PipelineModel

from askcast import cli, queries
from askcast.models.storage import load_classifier
from askcast.plans.datasets import read_daily_splits, read_tag_splits
from askcast.plans.ingest import current_questions
from askcast.plans.serving import read_responses
from askcast.sources import tables
from askcast.sources.splits import read_splits
from tests import rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to a temp directory with small input tables."""
    inputs = {
        "responses": (tables.RESPONSES, rows.learnable_responses(20)),
        "questions": (
            tables.QUESTIONS,
            [rows.question(0) | item for item in rows.learnable_items(range(190, 240))],
        ),
        "requests": (
            tables.REQUESTS,
            [
                rows.make_request(0, "vague broken urgent"),
                rows.make_request(1, "minimal example output"),
            ],
        ),
        "vectors": (tables.WORD_VECTORS, rows.word_vectors(32)),
        "stop": (tables.STOP_WORDS, [{"word": "the"}]),
        "saved": (tables.SAVED_MODELS, [rows.make_saved_model(1)]),
    }
    for name, content in inputs.items():
        rows.write_file(tmp_path / name / "part.parquet", *content)
    return lambda line: cli.main(
        [arg.replace("~", str(tmp_path)) for arg in line.split()]
    )


def predictions(spark, folder: Path) -> dict[int, float]:
    return dict(
        read_responses(spark, str(folder)).select("request_id", "prediction").collect()
    )


def test_trains_and_scores_both_classifiers_from_json_lines(spark, tmp_path, run):
    lines = [
        json.dumps(row, default=datetime.isoformat)
        for row in rows.learnable_responses(40)
    ]
    (tmp_path / "landed.json").write_text("\n".join(lines))
    run(
        "prepare --responses ~/landed.json --format json --output ~/data --test-ratio 0.25"
    )
    split_counts = (
        read_splits(spark, str(tmp_path / "data/splits")).groupBy("split").count()
    )
    assert dict(split_counts.collect()) == {"train": 260, "val": 40, "test": 100}

    path_args = "--splits ~/data/splits --models ~/models --metrics ~/metrics"
    run(f"train-logistic {path_args}")
    run(f"train-neural {path_args} --word-vectors ~/vectors --max-epochs 15")
    run("score --requests ~/requests --model ~/models/logistic --output ~/batch")
    run("stream-score --requests ~/requests --model ~/models/neural --output ~/stream")
    assert predictions(spark, tmp_path / "batch") == {0: 0, 1: 1}
    assert predictions(spark, tmp_path / "stream") == {0: 0, 1: 1}
    assert (
        "yourselves"
        in load_classifier(spark, str(tmp_path / "models/logistic")).stop_words
    )

    run(
        "tune --splits ~/data/splits --models ~/models --stop-words ~/stop --strengths 0.1 1"
    )
    assert load_classifier(spark, str(tmp_path / "models/logistic")).stop_words == [
        "the"
    ]


def test_refresh_with_args_file_publishes_model_for_serving(
    spark, tmp_path, run, capsys
):
    (tmp_path / "daily.args").write_text("--tag=machine-learning\n--val-ratio=0.2")
    run(
        "refresh @~/daily.args --responses ~/responses --output ~/daily --history ~/saved"
    )
    assert "|  val| 40|" in capsys.readouterr().out
    run("score --requests ~/requests --history ~/saved --output ~/answers")
    assert predictions(spark, tmp_path / "answers") == {0: 0, 1: 1}
    run("predict <p>minimal</p> --model ~/daily")
    assert re.search(r"<p>minimal</p>\|0\.\d+\| +1\.0\|", capsys.readouterr().out)
    run(
        "evaluate --splits ~/daily/logistic/splits --history ~/saved --metrics ~/metrics"
    )
    assert (tmp_path / "metrics/model-2/_SUCCESS").exists()


def test_later_runs_use_tuned_settings_unless_overridden(spark, tmp_path, run):
    run("prepare --responses ~/responses --output ~")
    daily_args = "--responses ~/responses --output ~/daily"
    run(
        f"tune-and-refresh {daily_args} --splits ~/splits --try-buckets 99 --try-min-doc-freqs 2"
    )
    run(f"refresh {daily_args} --strength 2")
    _, hashing_tf, _, lr_model = PipelineModel.load(
        str(tmp_path / "daily/logistic/model")
    ).stages
    assert (hashing_tf.getNumFeatures(), lr_model.getRegParam()) == (99, 2)

    run("promote --splits ~/splits --history ~/saved --buckets 300 --stop-words ~/stop")
    run("score --requests ~/requests --history ~/saved --output ~/answers")
    assert predictions(spark, tmp_path / "answers") == {0: 0, 1: 1}


def test_dataset_and_ingest_jobs_write_expected_row_counts(spark, tmp_path, run):
    run("backfill --responses ~/responses --output ~ --days 2021-03-02 2021-03-04")
    assert read_daily_splits(spark, str(tmp_path)).count() == 80
    run("prepare-per-tag --questions ~/questions --output ~")
    assert read_tag_splits(spark, str(tmp_path), "machine-learning").count() == 50
    run("load-questions --questions ~/questions --output ~")
    run("merge --responses ~/responses --output ~")
    assert current_questions(spark, str(tmp_path)).read().count() == 240


@pytest.mark.parametrize(
    ("line", "stored"),
    [
        (
            "train-per-tag --questions ~/questions --models ~ --metrics ~/m",
            "logistic_per_tag",
        ),
        (
            "refresh-neural --responses ~/responses --output ~ --max-epochs 9",
            "neural/model",
        ),
        (
            "stream-hourly --requests ~/requests --history ~/saved --output ~",
            "hourly_predictions",
        ),
        (
            "stream-accuracy --questions ~/questions --history ~/saved --output ~",
            "daily_accuracy",
        ),
        ("stream-examples --responses ~/responses --output ~", "examples"),
        ("stream-counts --responses ~/responses --output ~", "ingest_counts"),
        ("stream-questions --questions ~/questions --output ~", "current_questions"),
        ("stream-idf --questions ~/questions --output ~", "term_weights"),
    ],
    ids=lambda text: text.split()[0],
)
def test_job_writes_parquet_output(tmp_path, run, line, stored):
    run(line)
    assert any((tmp_path / stored).rglob("*.parquet"))


def test_looks_up_query_by_name(spark, tmp_path, odd_data, run):
    run(f"query cleaning_rule_effects --data {odd_data} --output ~")
    assert spark.read.parquet(str(tmp_path / "cleaning_rule_effects")).count() == 7
    for name in ("unknown", "new_folder", "_logistic", "FUNNEL_SQL"):
        with pytest.raises(ValueError, match="no query"):
            queries.get_query(name)


def test_invalid_ratios_or_missing_model_fail_before_writing(tmp_path, run):
    with pytest.raises(ValueError, match="ratios"):
        run("prepare --responses ~/responses --output ~/out --test-ratio 0.95")
    with pytest.raises(SystemExit, match="no model"):
        run("score --requests ~/requests --output ~/out")
    assert not (tmp_path / "out").exists()
