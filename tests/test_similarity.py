"""Test exact and approximate set similarity against a brute-force Python baseline."""

import math
import random
from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    split,
)

from tests.support import assert_same_records, records, run_sql, collect_sorted_tuples
from textsignal.functions.splits import split_by_cycle
from textsignal.operators import (
    jaccard,
    minhash,
    prefix_filter,
    similarity_join,
    word_sets,
)
from textsignal.plans import (
    nearest_days,
    nearest_days_sql,
    similar_days,
    similar_days_sql,
)

PAIR_COLUMNS = ("test_symbol", "test_day", "train_symbol", "train_day")


def jaccard_similarity(left, right):
    return len(left & right) / len(left | right)


def generate_similar_sets(count, seed=1):
    """Generate sets of 1 to 60 words; a third are identical and many others are near-duplicates."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(150)]
    sets = [set("abc"), set("abcde")]
    while len(sets) < count:
        original = set(rng.sample(words, rng.randint(1, 60)))
        variant = {word for word in sorted(original) if rng.random() < 0.8} | {
            rng.choice(words)
        }
        sets += [original, variant, {"error"}]
    return sets


def sets_to_texts_df(spark, sets):
    """Build two overlapping text rows per set. Even-indexed sets are train; the rest are test."""
    rows = [
        (set_id, "test" if set_id % 2 else "train", " ".join(subset))
        for set_id, words in enumerate(sets)
        for subset in (sorted(words), sorted(words)[::2])
    ]
    return spark.createDataFrame(rows, "number int, split string, text string")


def brute_force_similarities(sets):
    return {
        (test, train): jaccard_similarity(sets[test], sets[train])
        for test in range(1, len(sets), 2)
        for train in range(0, len(sets), 2)
    }


@pytest.fixture(params=["whole", "cut up"])
def limits(request, monkeypatch):
    """Run with the default limits, and with limits low enough to split sets, buckets and tiles."""
    if request.param == "cut up":
        monkeypatch.setattr(word_sets, "GATHERED_BYTES", 60)
        monkeypatch.setattr(word_sets, "PIECE_WORDS", 12)
        monkeypatch.setattr(similarity_join, "SLICE_SETS", 2)
        monkeypatch.setattr(similarity_join, "CROWDING_SAMPLE", 1.0)
        monkeypatch.setattr(jaccard, "BLOCK_DAYS", 32)
        monkeypatch.setattr(jaccard, "SHARD_MEMBERS", 200)
        monkeypatch.setattr(jaccard, "_MATRIX_WORDS", 16)


@pytest.mark.usefixtures("limits")
def test_tiled_jaccard_matches_brute_force(spark):
    sets = [*generate_similar_sets(90), {"lonely"}, {"unlike anything"}]
    days = [date(1969, 12, 1) + timedelta(days=offset) for offset in range(len(sets))]
    words_df = spark.createDataFrame(
        [
            (days[n], "test" if n % 2 else "train", word)
            for n, s in enumerate(sets)
            for word in s
        ],
        "day date, split string, word string",
    )
    piece = pmod(F.hash("word"), 7).alias("piece")
    pieces = words_df.groupBy("day", "split", piece).agg(
        collect_list("word").alias("words")
    )

    pairs = [
        (days[test], days[train], score)
        for (test, train), score in brute_force_similarities(sets).items()
    ]
    ranked = [
        sorted((p for p in pairs if p[0] == day), key=lambda p: -p[2])
        for day in days[1::2]
    ]
    top_ties = [
        pair for matches in ranked for pair in matches if pair[2] == matches[0][2]
    ]
    top_three = [pair for matches in ranked for pair in matches[:3]]

    columns = ["test_day", "train_day", "jaccard"]
    assert (
        collect_sorted_tuples(jaccard.compute_similarity_matrix(pieces).select(columns))
        == pairs
    )
    assert collect_sorted_tuples(
        jaccard.find_most_similar(pieces).select(columns)
    ) == sorted(top_ties)
    assert collect_sorted_tuples(
        jaccard.find_top_k_similar(pieces, 3).select(columns)
    ) == sorted(top_three)


def test_nearest_days_match_sql_with_chunked_vocabulary(spark, odd_dir, monkeypatch):
    monkeypatch.setattr("textsignal.operators.nearest_days.PIECE_WORDS", 30)
    monkeypatch.setattr(jaccard, "SHARD_MEMBERS", 5000)
    actual = records(nearest_days.nearest_day_predictions(spark, odd_dir))
    assert_same_records(actual, run_sql(nearest_days_sql.NEAREST_DAYS, odd_dir))


@pytest.mark.usefixtures("limits")
def test_similarity_joins_match_brute_force(spark):
    sets = generate_similar_sets(300)
    prepared = word_sets.WordSets(
        sets_to_texts_df(spark, sets), ["number"], split("text", " ")
    )

    def find_pairs(candidate_fn, threshold):
        pairs = similarity_join.find_similar_pairs(
            prepared, candidate_fn(prepared, threshold), threshold
        )
        return collect_sorted_tuples(pairs.drop("shared_words"))

    def get_expected_pairs(threshold):
        return [
            (*pair, score)
            for pair, score in brute_force_similarities(sets).items()
            if score >= threshold
        ]

    assert (1, 0, 0.6) in get_expected_pairs(0.6)
    for threshold, words in [(0.25, 1), (0.6, 2), (0.6, 3)]:
        candidate_fn = partial(similarity_join.prefix_candidates, words=words)
        assert find_pairs(candidate_fn, threshold) == get_expected_pairs(threshold)

    for band_rows in (3, 6):
        banding = minhash.LshBanding.for_threshold(0.6, band_rows)
        actual = set(find_pairs(partial(minhash.band_candidates, banding=banding), 0.6))
        missed = set(get_expected_pairs(0.6)) - actual
        assert actual <= set(get_expected_pairs(0.6))
        assert len(missed) <= 3 and all(score < 1 for *_, score in missed)


def test_prefix_candidate_count_grows_subquadratically(spark):
    def count_candidates(num_sets):
        rng = random.Random(num_sets)
        sets = [
            {f"w{i}" for i in rng.sample(range(3000), 100)} for _ in range(num_sets)
        ]
        prepared = word_sets.WordSets(
            sets_to_texts_df(spark, sets), ["number"], split("text", " ")
        )
        return similarity_join.prefix_candidates(prepared, 0.6).count()

    assert count_candidates(5000) < 25 * count_candidates(500)


def test_common_word_sets_have_fewer_prefix_buckets_than_words(spark):
    rng = random.Random(2)
    sets = [{f"w{i}" for i in rng.sample(range(500), 140)} for _ in range(2000)]
    prepared = word_sets.WordSets(
        sets_to_texts_df(spark, sets), ["number"], split("text", " ")
    )
    buckets_df = prefix_filter.build_prefix_buckets(prepared.pieces, 0.6)
    assert buckets_df.agg(F.max(F.size("buckets"))).first()[0] < 140


@pytest.mark.parametrize(
    "words, pairs_per_set, piece_words", [(1, 1, 300), (2, 0.05, 1000)]
)
def test_combined_buckets_and_tiles_have_full_recall(
    spark, monkeypatch, words, pairs_per_set, piece_words
):
    monkeypatch.setattr(prefix_filter, "PAIRS_PER_SET", pairs_per_set)
    monkeypatch.setattr("textsignal.operators.sketch_tiles.TILE_SETS", 40)
    monkeypatch.setattr(word_sets, "GATHERED_BYTES", 1000)
    monkeypatch.setattr(word_sets, "PIECE_WORDS", piece_words)
    # Pairs with Jaccard similarity of exactly 0.6, varying in size and share of pair-unique words.
    rng, sets = random.Random(3), []
    for pair in range(150):
        scale, rare_fraction = rng.choice([1, 4, 20, 35, 70, 120]), rng.choice(
            [0, 0.02, 0.3, 0.9]
        )
        word_ids = rng.sample(range(700), 5 * scale)
        rare_start = rng.choice([0, 3 * scale])
        union = [
            (
                f"{pair}x{word}"
                if i >= rare_start and rng.random() < rare_fraction
                else f"w{word}"
            )
            for i, word in enumerate(word_ids)
        ]
        split_index = rng.randint(3 * scale, 5 * scale)
        sets += [set(union[:split_index]), {*union[: 3 * scale], *union[split_index:]}]

    prepared = word_sets.WordSets(
        sets_to_texts_df(spark, sets), ["number"], split("text", " ")
    )
    candidates = similarity_join.prefix_candidates(prepared, 0.6, words)
    actual_df = similarity_join.find_similar_pairs(prepared, candidates, 0.6).drop(
        "shared_words"
    )
    expected = [
        (*pair, score)
        for pair, score in brute_force_similarities(sets).items()
        if score >= 0.6
    ]
    assert len(expected) >= 150
    assert collect_sorted_tuples(actual_df) == expected


def test_finds_nearest_among_near_duplicates_with_few_candidates(spark, monkeypatch):
    shared = {f"w{i}" for i in range(100)}
    # All sets are near-duplicates, but each test set is closest to the preceding training set.
    sets = [
        shared | {f"own{n}", *(f"pair{n // 2}x{k}" for k in range(8))}
        for n in range(1000)
    ]
    prepared = word_sets.WordSets(
        sets_to_texts_df(spark, sets), ["number"], split("text", " ")
    )
    candidate_counts = []

    def measure_spy(prepared, candidates):
        candidate_counts.append(candidates.count())
        return similarity_join.measure(prepared, candidates)

    monkeypatch.setattr(minhash, "measure", measure_spy)
    nearest = collect_sorted_tuples(minhash.find_approximate_nearest(prepared, 0.5))
    assert all(
        score == jaccard_similarity(sets[test], sets[train])
        for test, train, score in nearest
    )
    assert sum(train == test - 1 for test, train, _ in nearest) >= 495
    assert sum(candidate_counts) < 500 * 500 / 10


def test_minhash_signatures_estimate_similarity_of_large_sets(spark, monkeypatch):
    monkeypatch.setattr(word_sets, "GATHERED_BYTES", 18_000)
    monkeypatch.setattr(word_sets, "PIECE_WORDS", 500)
    sets = []
    for pair in range(40):
        sets += [
            {f"{pair}x{n}" for n in range(shift, 2000 + shift)}
            for shift in (0, 50 * pair)
        ]
    pieces = word_sets.build_set_pieces(
        sets_to_texts_df(spark, sets), ["number"], split("text", " ")
    )
    by_pair = minhash.compute_signatures(pieces, ["number"]).groupBy(
        floor(col("number") / 2)
    )
    estimate = minhash.estimate_similarity(F.min("signature"), F.max("signature"))
    results = collect_sorted_tuples(by_pair.agg(estimate, F.max(F.size("signature"))))

    errors = [
        abs(score - jaccard_similarity(*sets[2 * pair : 2 * pair + 2]))
        for pair, score, _ in results
    ]
    assert results[0][1] == 1 and {size for *_, size in results} == {
        minhash.SIGNATURE_SIZE
    }
    assert max(errors) < 0.1 and sum(errors) / len(errors) < 0.035


@pytest.mark.parametrize("rows", [3, 5, 9])
def test_lsh_banding_preserves_recall_across_band_sizes(rows):
    banding = minhash.LshBanding.for_threshold(0.5, rows)
    assert (1 - 0.5**rows) ** banding.bands <= minhash.MISS_RATE


def test_ungrouped_days_are_distributed_across_tiles(spark, monkeypatch):
    tiled, assign = [], jaccard._assign_tiles
    monkeypatch.setattr(
        jaccard, "_assign_tiles", lambda *a: tiled.append(assign(*a)) or tiled[0]
    )
    day = date_from_unix_date("id")
    sets = spark.range(730).select(day, split_by_cycle(day), lit(0), array(lit("word")))
    jaccard.find_most_similar(sets.toDF("day", "split", "piece", "words"))
    tile_sizes = tiled[0].groupBy("test_block", "train_block").count().collect()
    assert max(row["count"] for row in tile_sizes) < 730 / 5


@pytest.fixture(scope="module")
def true_similarities(odd_dir):
    pairs = run_sql(similar_days_sql.OVERLAPPING_DAYS, odd_dir)
    return {
        tuple(pair[name] for name in PAIR_COLUMNS): pair["jaccard"] for pair in pairs
    }


def test_lsh_similar_days_has_high_recall(spark, odd_dir, true_similarities):
    actual = set(collect_sorted_tuples(similar_days.lsh_similar_days(spark, odd_dir)))
    expected = {
        (*pair, score) for pair, score in true_similarities.items() if score >= 0.6
    }
    assert actual <= expected
    assert len(expected - actual) <= math.ceil(len(expected) / 10) < len(actual)


def test_lsh_finds_nearest_day_when_similarity_meets_threshold(
    spark, odd_dir, true_similarities
):
    rows = records(similar_days.lsh_nearest_day(spark, odd_dir))
    nearest_by_key = {(row["symbol"], row["day"]): row for row in rows}
    assert len(nearest_by_key) == len(rows)
    for pair, score in true_similarities.items():
        assert score < 0.5 or nearest_by_key[pair[:2]]["jaccard"] >= score
        assert pair[:2] in nearest_by_key
    for key, row in nearest_by_key.items():
        neighbour = row["train_symbol"], row["train_day"]
        assert row["jaccard"] == true_similarities.get((*key, *neighbour))


def test_minhash_day_over_day_similarity_is_within_tolerance(spark, odd_dir):
    estimates = collect_sorted_tuples(
        similar_days.minhash_day_similarity(spark, odd_dir)
    )
    exact = sorted(
        tuple(row.values())
        for row in run_sql(similar_days_sql.DAY_OVER_DAY_SIMILARITY, odd_dir)
    )
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    assert all(
        abs(actual[3] - expected[3]) < 0.1 for actual, expected in zip(estimates, exact)
    )
