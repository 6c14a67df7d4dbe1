"""Search queries and data quality checks on the log of fetched questions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    asc,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    struct,
    unix_micros,
    when,
)

from askcast.operators.relational import first_per_key, top_per_group
from askcast.settings import SearchSettings

REQUIRED_FIELDS = ("question_id", "title", "body", "is_answered")

# HyperLogLog distinct counts use 2**14 registers: 8 kB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14


def latest_first_order() -> Column:
    """Return a sort key that orders by fetch time descending, then search tag ascending."""
    return struct(-unix_micros("fetched_at"), "search_tag")


def get_latest_questions(questions: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest record per question with its id, search tag, fetch time and ``columns``."""
    selected = questions.select("question_id", "search_tag", "fetched_at", *columns)
    return first_per_key(selected, ["question_id"], latest_first_order())


def filter_questions_by_tag(
    questions: DataFrame, tag: str = SearchSettings.tag
) -> DataFrame:
    """Return rows whose ``tags`` array contains an exact match for ``tag``."""
    return questions.where(array_contains("tags", tag))


def created_until(
    questions: DataFrame, cutoff: int = SearchSettings.created_until
) -> DataFrame:
    """Return rows created at or before ``cutoff``, given in epoch seconds."""
    return questions.where(col("creation_date") <= cutoff)


def explode_distinct_tags() -> Column:
    """Explode ``tags`` into one row per distinct non-null ``tag``."""
    return explode(array_distinct(array_compact("tags"))).alias("tag")


def _paginate_by_activity(
    latest: DataFrame, by: list[str], search: SearchSettings
) -> DataFrame:
    active = latest.where(col("last_activity_date").isNotNull())
    order = [desc("last_activity_date"), asc("question_id")]
    ranked = top_per_group(
        active, by, order, search.max_pages * search.page_size, "activity_rank"
    )
    return ranked.withColumn(
        "page", ceil(col("activity_rank") / search.page_size).cast("int")
    )


def rank_by_activity(
    questions: DataFrame, search: SearchSettings = SearchSettings()
) -> DataFrame:
    """Rank and paginate questions by most recent activity, without tag or date filters."""
    pages = _paginate_by_activity(
        get_latest_questions(questions, "last_activity_date", "title"), [], search
    )
    return pages.select(
        "activity_rank", "page", "question_id", "last_activity_date", "title"
    )


def rank_by_activity_per_tag(
    questions: DataFrame, search: SearchSettings = SearchSettings()
) -> DataFrame:
    """Rank and paginate each tag's questions by activity, applying the creation date cutoff."""
    latest = get_latest_questions(
        questions, "creation_date", "last_activity_date", "tags"
    )
    tagged = created_until(latest, search.created_until).select(
        explode_distinct_tags(), "question_id", "last_activity_date"
    )
    pages = _paginate_by_activity(tagged, ["tag"], search)
    return pages.select(
        "tag", "activity_rank", "page", "question_id", "last_activity_date"
    )


def summarize_completeness(questions: DataFrame) -> DataFrame:
    """Return one row with the non-null count of each required field and the complete row count."""
    is_complete = expr(" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_FIELDS))
    counts = questions.agg(
        count("*").alias("n_rows"),
        *(count(name).alias(f"n_{name}") for name in REQUIRED_FIELDS),
        count_if(is_complete).alias("n_complete"),
    )
    return counts.withColumn("complete", col("n_complete") == col("n_rows"))


def estimate_questions_per_tag(questions: DataFrame) -> DataFrame:
    """Count rows and estimate distinct questions (all and answered) per search tag."""

    def estimate_distinct(id_col: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(id_col, SKETCH_PRECISION))

    question_id = col("question_id")
    return questions.groupBy("search_tag").agg(
        count("*").alias("fetched_rows"),
        estimate_distinct(question_id).alias("distinct_questions"),
        estimate_distinct(when(col("is_answered"), question_id)).alias(
            "distinct_answered"
        ),
    )
