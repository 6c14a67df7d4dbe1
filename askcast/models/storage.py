"""Save and load logistic and neural classifiers as a Spark ML ``PipelineModel``."""

from posixpath import join

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from askcast.models.classifier import Classifier
from askcast.models.logistic import LogisticModel
from askcast.models.neural import NeuralModel
from askcast.models.word_vectors import WordVectorEncoder
from askcast.sources.folders import materialize, reads_from


def save_model(
    spark: SparkSession, pipeline: PipelineModel, output_dir: str, name: str
) -> str:
    """Save the model to ``output_dir/name``, overwriting any existing one, and return that path.

    A neural model's ``training_log`` is written under the same path.
    """
    path = join(output_dir, name)
    last_stage = pipeline.stages[-1]
    is_neural = isinstance(last_stage, NeuralModel)
    if is_neural and isinstance(last_stage.encoder, WordVectorEncoder):
        if reads_from(last_stage.encoder.vectors, path):
            last_stage.encoder.vectors = materialize(last_stage.encoder.vectors)
    pipeline.write().session(spark).overwrite().save(path)
    if is_neural:
        last_stage.write_log(spark, path)
    return path


def as_classifier(pipeline: PipelineModel) -> Classifier:
    """Convert a fitted pipeline to a classifier.

    The classifier can score any text column and adds no intermediate columns.
    """
    stage = pipeline.stages[-1]
    return (
        stage
        if isinstance(stage, NeuralModel)
        else LogisticModel.from_pipeline(pipeline)
    )


def load_classifier(spark: SparkSession, path: str) -> Classifier:
    """Load the logistic or neural model saved at ``path``."""
    try:
        return as_classifier(PipelineModel.read().session(spark).load(path))
    except AnalysisException as error:
        raise ValueError(f"there is no completely saved model in {path}") from error
