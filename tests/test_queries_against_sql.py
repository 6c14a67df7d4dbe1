"""Compare every query that can be expressed in SQL with its reference SQL statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from askcast.queries import (
    cleaning,
    datasets,
    evaluation,
    features,
    ingest,
    search,
    serving,
    streams,
    training,
)
from tests.comparison import assert_same_table, run_sql

SQL_STATEMENTS = {
    ingest.scan_pages: ingest.PAGING_FIELDS_SQL,
    ingest.explode_questions: ingest.LANDED_ITEMS_SQL,
    ingest.page_cutoff: ingest.KEPT_ITEMS_SQL,
    ingest.quota_status: ingest.QUOTA_STATUS_SQL,
    ingest.ingest_counts: ingest.PAGE_COUNTS_SQL,
    ingest.feed_stop_reasons: ingest.STOP_REASONS_SQL,
    ingest.merge_landed_questions: ingest.MERGED_QUESTIONS_SQL,
    search.filter_tag: search.TAGGED_QUESTIONS_SQL,
    search.filter_todate: search.EARLY_QUESTIONS_SQL,
    search.top_by_activity: search.MOST_ACTIVE_SQL,
    search.search_pages_by_tag: search.MOST_ACTIVE_BY_TAG_SQL,
    search.join_tags: search.JOINED_TAGS_SQL,
    search.check_completeness: search.COMPLETENESS_SQL,
    cleaning.clean_html: cleaning.CLEANED_BODIES_SQL,
    cleaning.mask_code: cleaning.MASKED_CODE_SQL,
    cleaning.strip_urls: cleaning.WITHOUT_URLS_SQL,
    cleaning.strip_attribute_tags: cleaning.WITHOUT_ATTRIBUTE_TAGS_SQL,
    cleaning.strip_newlines: cleaning.WITHOUT_NEWLINES_SQL,
    cleaning.strip_hyphens: cleaning.WITHOUT_HYPHENS_SQL,
    cleaning.strip_bare_tags: cleaning.WITHOUT_BARE_TAGS_SQL,
    cleaning.strip_symbols: cleaning.WITHOUT_SYMBOLS_SQL,
    cleaning.drop_error_rows: cleaning.BODIES_WITHOUT_ERRORS_SQL,
    cleaning.concat_title_body: cleaning.QUESTION_TEXTS_SQL,
    cleaning.encode_outcome: cleaning.OUTCOMES_SQL,
    cleaning.build_examples: cleaning.EXAMPLES_SQL,
    cleaning.cleaning_rule_effects: cleaning.RULE_EFFECTS_SQL,
    cleaning.preparation_funnel_by_tag: cleaning.FUNNEL_SQL,
    datasets.prepare_dataset: datasets.DATASET_SQL,
    datasets.prepare_tag_dataset: datasets.TAG_DATASET_SQL,
    datasets.prepare_datasets_per_tag: datasets.DATASETS_PER_TAG_SQL,
    datasets.backfill_daily_datasets: datasets.DAILY_DATASET_SIZES_SQL,
    datasets.shuffle_rows: datasets.SHUFFLED_EXAMPLES_SQL,
    datasets.split_sizes: datasets.SPLIT_SIZES_SQL,
    datasets.split_dataset: datasets.EXACT_SPLITS_SQL,
    datasets.approx_stable_split: datasets.STABLE_SPLITS_SQL,
    datasets.write_splits: datasets.SPLIT_SUMMARY_SQL,
    datasets.scan_splits: datasets.STORED_SPLITS_SQL,
    datasets.preview_rows: datasets.FIRST_TRAINING_ROWS_SQL,
    features.assemble_documents: features.DOCUMENTS_SQL,
    features.tokenize: features.TOKENS_SQL,
    features.normalize_tokens: features.WORDS_SQL,
    features.remove_stopwords: features.CONTENT_WORDS_SQL,
    features.stem_corpus: features.STEMS_SQL,
    features.finish_tokens: features.TOKEN_STAGES_SQL,
    features.hashing_tf: features.TERM_COUNTS_SQL,
    features.fit_idf: features.TERM_WEIGHTS_SQL,
    features.tfidf: features.TFIDF_SQL,
    features.hash_bucket_collisions: features.BUCKET_COLLISIONS_SQL,
    training.load_model: training.EXAMPLE_SCORES_SQL,
    serving.scan_requests: serving.REQUEST_TEXTS_SQL,
    serving.score_requests: serving.RESPONSES_SQL,
    serving.write_predictions: serving.PREDICTION_TEXTS_SQL,
    serving.score_requests_as_of: serving.REPLAYED_REQUESTS_SQL,
    serving.explain_predictions: serving.STRONGEST_STEMS_SQL,
    serving.score_raw_text: serving.DOCUMENT_SCORES_SQL,
    serving.rank_unanswered_questions: serving.RISKIEST_QUESTIONS_SQL,
    evaluation.accuracy: evaluation.OVERALL_ACCURACY_SQL,
    evaluation.write_metrics: evaluation.SPLIT_METRICS_SQL,
    evaluation.accuracy_by_split: evaluation.SPLIT_ACCURACY_SQL,
    evaluation.ranking_quality: evaluation.RANKING_QUALITY_SQL,
    evaluation.approx_accuracy: evaluation.SAMPLED_ACCURACY_SQL,
    evaluation.accuracy_by_tag: evaluation.TAG_CONFUSION_SQL,
    evaluation.backtest_saved_models: evaluation.BACKTEST_SQL,
    evaluation.serving_text_mismatch: evaluation.TEXT_MISMATCH_SQL,
    streams.score_stream: serving.RESPONSES_SQL,
    streams.stream_prepare_examples: streams.LANDED_EXAMPLES_SQL,
    streams.stream_ingest_counts: ingest.PAGE_COUNTS_SQL,
    streams.stream_latest_questions: streams.LATEST_QUESTIONS_SQL,
    streams.stream_idf: streams.RUNNING_TERM_WEIGHTS_SQL,
    streams.stream_hourly_predictions: streams.HOURLY_PREDICTIONS_SQL,
    streams.stream_daily_accuracy: streams.DAILY_ACCURACY_SQL,
}


@pytest.mark.parametrize("query", SQL_STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, query, small_data, odd_data, empty_data):
    data_folders = (small_data, odd_data, empty_data)
    with ThreadPoolExecutor() as pool:
        results = pool.map(
            lambda data_folder: query(spark, data_folder).toArrow(), data_folders
        )
        expected = [
            run_sql(SQL_STATEMENTS[query], data_folder) for data_folder in data_folders
        ]
        small_pair, odd_pair, empty_pair = zip(results, expected)
    assert_same_table(*small_pair)
    assert_same_table(*odd_pair)
    assert_same_table(*empty_pair)
