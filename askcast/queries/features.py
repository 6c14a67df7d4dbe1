"""Queries that turn the stored examples into tokens, stems, term vectors and embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from askcast.functions import text
from askcast.models.classifier import training_rows
from askcast.models.corpus_vectors import learn_word_vectors
from askcast.models.word_vectors import WordVectorEncoder
from askcast.operators import features
from askcast.queries import sql_parts as sql
from askcast.sources.folders import materialize
from askcast.sources.tables import EXAMPLES, WORD_VECTORS, load_stop_list

_STEMMED_CTES = sql.stemming_ctes("SELECT *, question AS text FROM labelled_examples")
_TRAIN_IDF_CTE = sql.idf_cte("(FROM docs WHERE split = 'train')")


def assemble_documents(spark: SparkSession, data_folder: str) -> DataFrame:
    """Convert each question to a document with inclusive begin and end character offsets."""
    documents = EXAMPLES.load(spark, data_folder).withColumn(
        "document", text.document("question")
    )
    return documents.select("example_id", "document.*")


DOCUMENTS_SQL = """
SELECT example_id, coalesce(question, '') AS text, 0 AS begin, length(text)::INTEGER - 1 AS "end"
FROM labelled_examples
"""


def tokenize(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each question's tokens and document end offset."""
    return EXAMPLES.load_spread(spark, data_folder).select(
        "example_id",
        text.document("question")["end"].alias("document_end"),
        text.tokens("question").alias("tokens"),
    )


TOKENS_SQL = r"""
SELECT example_id, length(text)::INTEGER - 1 AS document_end,
       list_filter(flatten([
           [regexp_extract(piece, pattern, 1), regexp_extract(piece, pattern, 2),
            regexp_extract(piece, pattern, 3)]
           FOR piece IN regexp_split_to_array(text, '[ \t-\r]+')
       ]), lambda token: token <> '') AS tokens
FROM (SELECT example_id, coalesce(question, '') AS text FROM labelled_examples)
""".replace("pattern", """'^([-.,;:!?*()"'']*)(.*?)([-.,;:!?*()"'']*)$'""")


def normalize_tokens(spark: SparkSession, data_folder: str) -> DataFrame:
    """Normalise each question's tokens, keeping only letters and plus signs."""
    examples = EXAMPLES.load_spread(spark, data_folder)
    return examples.select("example_id", text.words("question").alias("words"))


WORDS_SQL = (
    f"SELECT example_id, {sql.words('question')} AS words FROM labelled_examples"
)


def remove_stopwords(spark: SparkSession, data_folder: str) -> DataFrame:
    """Remove stop words from each question's normalised tokens, ignoring case."""
    stop_words = load_stop_list(spark, data_folder)
    filtered = features.with_content_words(
        EXAMPLES.load_spread(spark, data_folder), stop_words
    )
    return filtered.select("example_id", "words")


CONTENT_WORDS_SQL = f"""
SELECT example_id,
       list_filter(words, lambda word: NOT list_contains(stop, {sql.lower_case("word")})) AS words
FROM (SELECT *, (SELECT coalesce(list(word), []) FROM stop_words) AS stop FROM ({WORDS_SQL}))
"""


def stem_corpus(spark: SparkSession, data_folder: str) -> DataFrame:
    """Convert each question to the list of stems used by the logistic classifier."""
    stems = text.stems("question", load_stop_list(spark, data_folder))
    return EXAMPLES.load_spread(spark, data_folder).select(
        "example_id", stems.alias("stems")
    )


STEMS_SQL = f"""
WITH {_STEMMED_CTES}
SELECT example_id, coalesce(list(stem ORDER BY position) FILTER (stem IS NOT NULL), []) AS stems
FROM docs LEFT JOIN stems USING (doc) GROUP BY ALL
"""


def finish_tokens(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each question's ``token_features`` with the intermediate preprocessing outputs."""
    stop_words = load_stop_list(spark, data_folder)
    return features.with_content_words(
        EXAMPLES.load_spread(spark, data_folder), stop_words
    ).select(
        "example_id",
        text.tokens("question").alias("tokens"),
        text.words("question").alias("normalized"),
        col("words").alias("content_words"),
        text.stems("question", stop_words).alias("token_features"),
    )


TOKEN_STAGES_SQL = f"""
SELECT example_id, tokens, n.words AS normalized, c.words AS content_words, stems AS token_features
FROM ({TOKENS_SQL}) t
JOIN ({WORDS_SQL}) n USING (example_id)
JOIN ({CONTENT_WORDS_SQL}) c USING (example_id)
JOIN ({STEMS_SQL}) s USING (example_id)
"""


def _load_examples_with_terms(spark: SparkSession, data_folder: str) -> DataFrame:
    examples = EXAMPLES.load_spread(spark, data_folder)
    return features.with_terms(examples, load_stop_list(spark, data_folder))


def hashing_tf(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each question's term frequencies by hashing its stems into 1,000 buckets."""
    return features.explode_terms(
        _load_examples_with_terms(spark, data_folder), "example_id"
    )


TERM_COUNTS_SQL = f"""
WITH {_STEMMED_CTES}
SELECT example_id, bucket, term_count FROM docs JOIN terms USING (doc)
"""


def fit_idf(spark: SparkSession, data_folder: str) -> DataFrame:
    """Fit the inverse document frequency of each bucket on the training split."""
    frequencies = features.document_frequencies(
        training_rows(_load_examples_with_terms(spark, data_folder))
    )
    return features.idf_weights(frequencies).drop("examples")


TERM_WEIGHTS_SQL = (
    f"WITH {_STEMMED_CTES}, {_TRAIN_IDF_CTE} SELECT bucket, doc_freq, idf FROM weights"
)


def tfidf(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the non-zero TF-IDF features of all splits, with IDF fitted on the training split."""
    featurized = materialize(
        _load_examples_with_terms(spark, data_folder).select(
            "example_id", "split", "terms"
        )
    )
    _, idf = features.learn_idf(training_rows(featurized))
    return features.explode_weights(featurized, idf, "example_id")


TFIDF_SQL = f"""
WITH {_STEMMED_CTES}, {_TRAIN_IDF_CTE}
SELECT example_id, bucket, term_count * idf AS weight
FROM docs JOIN terms USING (doc) JOIN weights USING (bucket) WHERE idf <> 0
"""


def hash_bucket_collisions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count distinct stems per hash bucket to check whether 1,000 buckets are enough."""
    stop_words = load_stop_list(spark, data_folder)
    return features.bucket_collisions(
        EXAMPLES.load_spread(spark, data_folder), stop_words
    )


BUCKET_COLLISIONS_SQL = f"""
WITH {_STEMMED_CTES}
SELECT bucket, count(*) AS distinct_stems, sum(n)::BIGINT AS occurrences,
       first(stem ORDER BY n DESC, stem) AS top_stem, max(n) AS top_stem_occurrences
FROM (SELECT bucket, stem, count(*) AS n FROM stems GROUP BY ALL) GROUP BY ALL
"""


def approx_distinct_stems(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate the number of distinct stems per split and overall."""
    stop_words = load_stop_list(spark, data_folder)
    return features.estimate_vocabulary(
        EXAMPLES.load_spread(spark, data_folder), stop_words
    )


def embed_documents(spark: SparkSession, data_folder: str) -> DataFrame:
    """Embed each question as the mean of its pretrained word vectors."""
    encoder = WordVectorEncoder(WORD_VECTORS.load(spark, data_folder))
    examples = EXAMPLES.load_spread(spark, data_folder)
    return encoder.encode(examples).select("example_id", "encoded.*")


def learn_corpus_embeddings(spark: SparkSession, data_folder: str) -> DataFrame:
    """Embed the questions in all splits using word vectors fitted on the training split."""
    examples = EXAMPLES.load_spread(spark, data_folder)
    encoder = learn_word_vectors(training_rows(examples))
    return encoder.encode(examples).select("example_id", "split", "encoded.*")
