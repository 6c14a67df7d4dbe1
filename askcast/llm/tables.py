"""Definitions of the corpus tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from askcast.llm.support.texts import use_small_batches
from askcast.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
PAGES = Table("pages", "page_id bigint, url string, html string")


def load_documents(spark: SparkSession, data_folder: str) -> DataFrame:
    """Configure the session for long texts and load the documents, partitioned across cores."""
    use_small_batches(spark)
    return DOCUMENTS.load_spread(spark, data_folder)
