"""The TF-IDF logistic classifier as Spark ML stages: stemming, hashing TF, IDF and regression.

The fitted pipeline is a standard ``PipelineModel``. It can be saved, loaded and combined with other
Spark ML tools as usual.
"""

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from askcast.functions.text import stems
from askcast.models.classifier import require_rows
from askcast.operators.features import make_hashing_tf, with_terms
from askcast.settings import LogisticSettings
from askcast.sources.folders import staged


class Stemmer(
    Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Tokenises and normalises text, removes stop words, and stems the remaining tokens."""

    stopWords = Param(
        Params._dummy(),
        "stopWords",
        "lower-case words to leave out",
        TypeConverters.toListString,
    )

    @keyword_only
    def __init__(
        self,
        *,
        inputCol: str = "question",
        outputCol: str = "stems",
        stopWords: Sequence[str] = ()
    ) -> None:
        super().__init__()
        self._setDefault(inputCol="question", outputCol="stems", stopWords=[])
        self._set(**self._input_kwargs)

    def getStopWords(self) -> list[str]:
        """Return the value of ``stopWords`` or its default."""
        return self.getOrDefault(self.stopWords)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        stemmed = stems(self.getInputCol(), self.getStopWords())
        return dataset.withColumn(self.getOutputCol(), stemmed)


def fit_pipeline(
    train: DataFrame,
    stop_words: Sequence[str],
    settings: LogisticSettings = LogisticSettings(),
) -> PipelineModel:
    """Fit the full pipeline on the ``question`` and ``outcome`` columns.

    ``Pipeline.fit`` would repeat the stemming on every pass, so the term counts are staged first.
    """
    terms_df = with_terms(train, stop_words, buckets=settings.buckets)
    with staged(terms_df.select("terms", "outcome")) as terms_df:
        return fit_on_terms(terms_df, stop_words, settings)


def fit_on_terms(
    terms_df: DataFrame,
    stop_words: Sequence[str],
    settings: LogisticSettings = LogisticSettings(),
) -> PipelineModel:
    """Fit the pipeline on ``outcome`` and precomputed ``terms``.

    The objective is the mean log loss plus ``strength / 2`` times the squared L2 norm of the
    coefficients of the standardised features. The intercept is not penalised.
    """
    require_rows(terms_df)
    idf = IDF(minDocFreq=settings.min_doc_freq, inputCol="terms", outputCol="features")
    idf = idf.fit(terms_df)
    regression = LogisticRegression(labelCol="outcome", regParam=settings.strength)
    tf_stages = [
        Stemmer(stopWords=list(stop_words)),
        make_hashing_tf("stems", settings.buckets),
    ]
    return PipelineModel([*tf_stages, idf, regression.fit(idf.transform(terms_df))])
