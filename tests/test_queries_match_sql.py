"""Compare every query expressible in SQL against its reference SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_records, records, run_sql
from textsignal.plans import (
    backfills,
    backfills_sql,
    corpus,
    corpus_sql,
    ingestion,
    ingestion_sql,
    naive_bayes,
    naive_bayes_sql,
    nearest_days,
    nearest_days_sql,
    relevance,
    relevance_sql,
    sentiment,
    sentiment_sql,
    similar_days,
    similar_days_sql,
    stocks,
    stocks_sql,
    streams,
    streams_sql,
    terms,
    terms_sql,
    validation,
    validation_sql,
    whole_jobs,
    whole_jobs_sql,
    word_scores,
    word_scores_sql,
)

SQL_BY_QUERY = {
    whole_jobs.word_score_job: whole_jobs_sql.WORD_SCORE_ACCURACY,
    whole_jobs.nearest_day_job: whole_jobs_sql.NEAREST_DAY_ACCURACY,
    whole_jobs.prediction_backtest_job: whole_jobs_sql.BACKTEST_VALUES,
    ingestion.headline_csv_load: ingestion_sql.LOADED_HEADLINES,
    ingestion.post_csv_load: ingestion_sql.LOADED_POSTS,
    ingestion.forum_dataset_job: ingestion_sql.FORUM_POSTS,
    ingestion.social_posts_union: ingestion_sql.SOCIAL_ITEMS,
    ingestion.microblog_thread_roots: ingestion_sql.CONVERSATION_ROOTS,
    ingestion.microblog_dataset_job: ingestion_sql.INDEX_MESSAGES,
    validation.headline_file_validation: validation_sql.HEADLINE_FILE_REPORT,
    validation.post_file_validation: validation_sql.POST_FILE_REPORT,
    validation.post_file_column_types: validation_sql.POST_COLUMN_TYPES,
    validation.post_day_validation: validation_sql.POST_DAY_REPORT,
    validation.headline_label_audit: validation_sql.LABEL_AUDIT,
    validation.headline_split_balance: validation_sql.SPLIT_BALANCE,
    backfills.headline_store_upsert: backfills_sql.LATEST_HEADLINES,
    backfills.word_count_incremental_merge: backfills_sql.TRAINING_WORD_COUNTS,
    backfills.price_store_upsert: backfills_sql.CURRENT_PRICES,
    backfills.daily_corpus_backfill: corpus_sql.DAILY_DOCUMENTS,
    word_scores.headline_day_words: word_scores_sql.DAY_WORD_COUNTS,
    word_scores.word_scores: word_scores_sql.WORD_SCORES,
    word_scores.top_scored_words: word_scores_sql.TOP_WORDS,
    word_scores.word_score_predictions: word_scores_sql.DAY_PREDICTIONS,
    word_scores.word_score_explanations: word_scores_sql.DAY_EXPLANATIONS,
    word_scores.word_score_auc: word_scores_sql.AREAS_UNDER_ROC,
    word_scores.word_score_accuracy_by_symbol: word_scores_sql.ACCURACY_BY_SYMBOL,
    word_scores.word_score_parameter_sweep: word_scores_sql.ACCURACY_BY_SETTING,
    word_scores.word_score_walk_forward: word_scores_sql.ACCURACY_BY_MONTH,
    word_scores.comment_word_score_predictions: word_scores_sql.COMMENT_DAY_PREDICTIONS,
    nearest_days.jaccard_vocabulary: nearest_days_sql.SET_VOCABULARY,
    nearest_days.day_word_sets: nearest_days_sql.DAY_SETS,
    nearest_days.jaccard_day_pairs: nearest_days_sql.SIMILARITY_MATRIX,
    nearest_days.nearest_day_predictions: nearest_days_sql.NEAREST_DAYS,
    nearest_days.nearest_days_vote: nearest_days_sql.NEIGHBOUR_VOTES,
    nearest_days.nearest_day_threshold_sweep: nearest_days_sql.ACCURACY_BY_THRESHOLD,
    nearest_days.nearest_post_day: nearest_days_sql.NEAREST_COMMENT_DAYS,
    nearest_days.predictor_agreement: nearest_days_sql.PREDICTOR_AGREEMENT,
    similar_days.similar_days_across_symbols: similar_days_sql.HIGH_SIMILARITY_DAYS,
    relevance.keyword_threads: relevance_sql.KEYWORD_THREADS,
    relevance.relevant_comments: relevance_sql.RELEVANT_COMMENTS,
    relevance.bloom_relevant_comments: relevance_sql.RELEVANT_COMMENT_LABELS,
    stocks.price_label_job: stocks_sql.PRICE_LABELS,
    stocks.stock_thread_matches: stocks_sql.THREAD_MATCHES,
    stocks.post_price_merge_job: stocks_sql.PRICED_COMMENTS,
    stocks.posts_next_trading_day: stocks_sql.NEXT_TRADING_DAYS,
    stocks.stock_day_term_counts: stocks_sql.STOCK_DAY_TERMS,
    stocks.per_stock_classifiers: stocks_sql.STOCK_DAY_PREDICTIONS,
    corpus.daily_corpus: corpus_sql.DAILY_DOCUMENTS,
    corpus.corpus_day_lookup: corpus_sql.DOCUMENTS_OF_ONE_DAY,
    corpus.corpus_vocabulary: corpus_sql.TERM_VOCABULARY,
    corpus.corpus_count_vectors: corpus_sql.VECTOR_ENTRIES,
    corpus.day_feature_assembly: corpus_sql.ASSEMBLED_FEATURES,
    terms.comment_ngram_counts: terms_sql.NGRAM_COUNTS,
    terms.term_change_correlation: terms_sql.TERM_CHANGE_CORRELATIONS,
    naive_bayes.naive_bayes_model: naive_bayes_sql.MODEL_PARAMETERS,
    naive_bayes.naive_bayes_predictions: naive_bayes_sql.DAY_PREDICTIONS,
    naive_bayes.naive_bayes_smoothing_search: naive_bayes_sql.SMOOTHING_SEARCH,
    naive_bayes.ngram_day_classifier: naive_bayes_sql.NGRAM_DAY_PREDICTIONS,
    naive_bayes.comment_classifier: naive_bayes_sql.COMMENT_PREDICTIONS,
    naive_bayes.saved_model_scoring: naive_bayes_sql.FORUM_COMMENT_SCORES,
    sentiment.lexicon_sentiment_job: sentiment_sql.POST_SENTIMENT,
    sentiment.headline_lexicon_predictions: sentiment_sql.HEADLINE_SENTIMENT,
    sentiment.daily_sentiment_by_source: sentiment_sql.DAILY_SENTIMENT_BY_SOURCE,
    sentiment.sentiment_index_correlation: sentiment_sql.INDEX_CORRELATIONS,
    sentiment.stock_sentiment_correlation: sentiment_sql.STOCK_CORRELATIONS,
    streams.stream_post_file_landing: ingestion_sql.LOADED_POSTS,
    streams.stream_forum_comment_upsert: streams_sql.CURRENT_COMMENT_VERSIONS,
    streams.stream_relevant_comments: streams_sql.DATED_RELEVANT_COMMENTS,
    streams.stream_price_labels: streams_sql.LATEST_PRICE_LABELS,
    streams.stream_daily_sentiment: streams_sql.DAILY_MESSAGE_SENTIMENT,
    streams.stream_day_classification: streams_sql.DAILY_MESSAGE_PREDICTIONS,
    streams.stream_headline_predictions: streams_sql.SCORED_TEST_DAYS,
    streams.stream_nearest_day: streams_sql.EARLIEST_NEAREST_DAYS,
}

# Together, these queries cover the salted shuffle join for every lookup type.
SHUFFLE_JOIN_QUERIES = [
    word_scores.word_score_accuracy_by_symbol,
    nearest_days.nearest_day_predictions,
    relevance.bloom_relevant_comments,
    stocks.posts_next_trading_day,
    validation.post_day_validation,
    ingestion.post_csv_load,
]


def name_of(query):
    return query.__name__


@pytest.fixture(scope="module")
def results(request, spark, odd_dir, empty_dir):
    """Run the selected cases in a thread pool, since planning time dominates small queries."""
    data_dirs = {"odd": odd_dir, "empty": empty_dir}
    selected_cases = [
        (item.callspec.params["query"], item.callspec.params["tables"])
        for item in request.session.items
        if item.function is test_query_matches_sql
    ]

    def run_case(query, tables):
        return records(query(spark, data_dirs[tables])), run_sql(
            SQL_BY_QUERY[query], data_dirs[tables]
        )

    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_case, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=name_of)
@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_query_matches_sql(results, query, tables):
    assert_same_records(*results[query, tables].result())


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("query", SHUFFLE_JOIN_QUERIES, ids=name_of)
def test_query_matches_sql_without_broadcasts(spark, odd_dir, query):
    assert_same_records(
        records(query(spark, odd_dir)), run_sql(SQL_BY_QUERY[query], odd_dir)
    )
