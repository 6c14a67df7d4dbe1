"""From raw documents to a tokenized training mix, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory. All but the last return rows of ``docs`` unchanged, including extra
columns of any name. Every stage processes texts of any length without truncation, accepts nulls in
any column, and returns an empty DataFrame for empty input.
"""

import argparse
import logging
from collections.abc import Sequence
from contextlib import nullcontext
from functools import partial
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from askcast.llm.exact_dedup import drop_exact_copies
from askcast.llm.language_id import LanguageFilters
from askcast.llm.mixing import cyclic_weights, mix_documents
from askcast.llm.simhash import drop_near_copies
from askcast.llm.support.stages import chained, files_version, run_resumable_stages
from askcast.llm.support.texts import use_small_batches
from askcast.llm.tables import DOCUMENTS
from askcast.llm.tokenizer import PieceTokenizer, round_trip_digests
from askcast.sources.folders import exists, new_folder, whole_job


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language filters on the labelled documents and drop texts that match no known language.

    Null texts and texts without letters are dropped, as are all rows if no document has a ``lang``.
    Filtering ignores a document's own ``lang``, so duplicate rows are kept or dropped together.
    """
    use_small_batches(spark)
    return LanguageFilters.fit(docs).keep_identified(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest ID.

    Null text is treated as empty and null IDs sort last. Identical rows are reduced to one.
    """
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Documents are linked when the SimHashes of their 3-word shingles are within Hamming distance 3.
    Null text is treated as empty and null IDs sort last. Identical rows are reduced to one.
    """
    use_small_batches(spark)
    return drop_near_copies(docs, shingle_words=3, radius=3)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each row 0 to 3 times to give the sources, sorted by name, weights 1, 2, 3, 1, 2, ...

    Rows are returned in mix order, and a null source sorts last. Texts without words are dropped,
    and duplicate rows are sampled individually.
    """
    use_small_batches(spark)
    return mix_documents(docs, cyclic_weights((1, 2, 3)), max_epochs=3)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, token count, and digests of the IDs and the decoded text.

    Null text has no token IDs. The only input columns kept are ``doc_id``, ``lang`` and ``source``.
    """
    use_small_batches(spark)
    round_trip = PieceTokenizer.load(spark).round_trip("text").alias("trip")
    return docs.select("doc_id", "lang", "source", round_trip).select(
        "doc_id", *round_trip_digests(col("trip")), "lang", "source", "trip.ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_dedup", remove_near_copies),
    ("source_mixing", mix_to_target_weights),
    ("sentencepiece", encode_pieces),
]


def write_result(
    spark: SparkSession, sf_dir: str, output: str, resume_in: str | None = None
) -> None:
    """Run all stages on ``documents`` and write the result to ``output`` as Parquet.

    Each intermediate Parquet table is deleted once the next is written. If ``resume_in`` is set,
    they are kept there instead, and a later run on the same input files skips completed stages.
    """
    if exists(spark, output):
        raise FileExistsError(f"{output} exists already")
    *upstream_stages, (_, final_stage) = (
        (name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES
    )
    docs = DOCUMENTS.load_spread(spark, sf_dir)
    if resume_in:
        checkpoint_dir = join(resume_in, files_version(DOCUMENTS.load(spark, sf_dir)))
        upstream_context = nullcontext(
            run_resumable_stages(docs, upstream_stages, checkpoint_dir)
        )
    else:
        upstream_context = chained(docs, upstream_stages)
    with upstream_context as docs, whole_job(spark):
        final_stage(docs).write.parquet(output)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages on ``documents``, stored under ``spark.checkpoint.dir``."""
    output = new_folder(spark, "corpus")
    write_result(spark, sf_dir, output)
    return spark.read.parquet(output)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the tokenized mix"
    )
    parser.add_argument(
        "--resume-in", help="folder that keeps finished stages for a later run"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("askcast").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("corpus pipeline").config(
        "spark.ui.enabled", False
    )
    write_result(builder.getOrCreate(), args.data, args.output, args.resume_in)


if __name__ == "__main__":
    main()
