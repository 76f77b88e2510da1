"""Stores and streams that are stopped at a write, resumed and run again, end up right."""

import os
from datetime import timedelta
from itertools import count

import pytest
from pyspark.sql.functions import day

from tests.odd_rows import POST_HEADER, at, make_post
from tests.support import (
    assert_same_records,
    records,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)
from tests.test_queries_match_sql import SQL_BY_QUERY
from textsignal.core.joins import lookup_join
from textsignal.core.outputs import ensure
from textsignal.core.store import Table
from textsignal.core.word_lists import Lexicon, WordList
from textsignal.incremental.comments import CorpusStore, RelevantCommentStore
from textsignal.incremental.headlines import HeadlineStore
from textsignal.incremental.prices import PriceStore
from textsignal.operators.headlines import with_day
from textsignal.plans import backfills, streams
from textsignal.sources.headline_files import HEADLINE_FORMAT
from textsignal.sources.tables import SCHEMAS, load_table
from textsignal.streaming.forum import land_post_files
from textsignal.streaming.microblog import track_daily_sentiment

QUERIES = [
    getattr(module, name) for module in (backfills, streams) for name in module.__all__
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_a_stopped_run_resumes_without_losing_or_doubling_rows(
    spark, tiny_dir, tmp_path, monkeypatch, query
):
    append, writes = Table.append, count()

    def stop_after_one_write_of_the_second_batch(table, rows, batch):
        if batch != 1 or next(writes) == 0:
            append(table, rows, batch)
        if batch == 1:
            raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(Table, "append", stop_after_one_write_of_the_second_batch)
        query(spark, tiny_dir, str(tmp_path))

    expected = run_sql(SQL_BY_QUERY[query], tiny_dir)
    assert_same_records(records(query(spark, tiny_dir, str(tmp_path))), expected)
    batches = set(tmp_path.rglob("batch=*"))
    assert_same_records(records(query(spark, tiny_dir, str(tmp_path))), expected)
    assert set(tmp_path.rglob("batch=*")) == batches


def test_headline_batches_are_planned_from_the_list_of_files(
    spark, tmp_path, monkeypatch
):
    def file(name, landed, *starts):
        lines = [
            ",".join(HEADLINE_FORMAT.header),
            *(start + "," * 24 for start in starts),
        ]
        return name, "A", at(f"2020-01-0{landed}"), "\n".join(lines)

    # Headlines and faulty files made up for the test.
    stored = [
        ("A", "2016-01-01", 1, "old"),
        ("A", "2016-01-03", 1, "kept"),
        (None, "2016-01-01"),
    ]
    files = [
        file("a.csv", 1, "2016-01-01,1,first", "2016-01-02,1,first"),
        file(
            "b.csv",
            2,
            "2016-01-01,0,twice",
            "2016-01-01,0,twice",
            "2016-01-02,0,second",
        ),
        file("c.csv", 2, "2016-01-02,,"),
        file("d.csv", 3, "2016-01-03,up,rejected"),
        file("e.csv", 4),
        ("f.csv", "A", at("2020-01-05"), ""),
    ]
    data_dir = write_tables(
        tmp_path, {"daily_headlines": stored, "headline_files": files}
    )
    opened = []

    def recording(session, path, build):
        opened.extend(build().inputFiles())
        return ensure(session, path, build)

    monkeypatch.setattr("textsignal.incremental.batches.ensure", recording)
    merged = backfills.headline_store_upsert(spark, data_dir)
    assert collect_sorted_tuples(
        merged.select("symbol", day("day"), "file_name", "label", "top1")
    ) == [
        (None, 1, None, None, None),
        *[("A", 1, "b.csv", 0, "twice")] * 2,
        ("A", 2, "c.csv", None, None),
        ("A", 3, None, 1, "kept"),
    ]
    assert [os.path.basename(path) for path in opened] == ["headline_files.parquet"]


def test_finding_last_deliveries_skips_the_initial_headlines(
    spark, tiny_dir, tmp_path, monkeypatch, capsys
):
    def explaining(rows, last, *arguments):
        last.explain()
        return lookup_join(rows, last, *arguments)

    monkeypatch.setattr("textsignal.incremental.headlines.lookup_join", explaining)
    initial = with_day(load_table(spark, tiny_dir, "daily_headlines"))
    store = HeadlineStore(spark, str(tmp_path))
    store.initialise(initial)
    assert store.read().count() == initial.count()
    assert "PushedFilters: [IsNotNull(delivery.batch)]" in capsys.readouterr().out


def test_a_late_title_rebuilds_only_the_days_of_its_thread(spark, tmp_path):
    store = CorpusStore(spark, str(tmp_path))
    first = [
        make_post(1, "late", comment="a", time="2022-01-01"),
        make_post(2, "early", "SP500", "b", time="2022-01-01"),
        make_post(3, "early", comment="untouched", time="2022-01-02"),
    ]
    second = [
        make_post(4, "late", title="s&p500"),
        make_post(5, "early", title="sp500 again"),
    ]
    for batch, rows in [(0, first), (1, second), (0, first)]:
        store.apply(spark.createDataFrame(rows, SCHEMAS["posts"]), batch)
    assert collect_sorted_tuples(store.read().select("text")) == [
        ("ab",),
        ("untouched",),
    ]
    assert collect_sorted_tuples(store.chunks.read_batch(1).select("text")) == [("ab",)]


def test_a_corrected_price_rewrites_its_date_and_the_next_only(spark, tmp_path):
    def fetches(fetched, prices):
        rows = [
            ("A", at(f"2022-01-0{n}").date(), p, at(fetched)) for n, p in prices.items()
        ]
        return spark.createDataFrame(rows, SCHEMAS["stock_prices"])

    store = PriceStore(spark, str(tmp_path))
    store.apply(fetches("2022-02-02", {1: 1.0, 2: 2.0, 3: 4.0, 4: 8.0}), "first")
    store.apply(fetches("2022-02-03", {2: 8.0, 4: None}), "correction")
    store.apply(fetches("2022-02-01", {3: 100.0}), "stale")
    assert store.table.read_batch("correction").count() == 2
    assert store.table.read_batch("stale").isEmpty()
    changes = [row.pct_change for row in store.read().orderBy("trade_date").collect()]
    assert changes == [None, 700.0, -50.0, 100.0]


def test_files_that_appear_later_are_landed_once_however_old(spark, tmp_path):
    folder = tmp_path / "in"
    output = str(tmp_path / "out")
    folder.mkdir()
    for number, dated in [(1, at("2022-01-01")), (2, at("2012-01-01"))]:
        file = folder / f"{number}.csv"
        file.write_text(f"{POST_HEADER}\n{number}¥t¥¥¥¥¥¥", encoding="utf-8")
        os.utime(file, (dated.timestamp(), dated.timestamp()))
        landed = land_post_files(spark, str(folder), output)
    assert collect_sorted_tuples(landed.select("file_name", "row_idx")) == [
        ("1.csv", 1),
        ("2.csv", 2),
    ]


def test_a_message_redelivered_after_a_restart_counts_once(spark, tmp_path):
    feed = str(tmp_path / "feed")
    schema = SCHEMAS["microblog_posts"]
    lexicon = Lexicon(positive=WordList(["good"]), negative=WordList(["bad"]))
    old = (1, None, "good", at("2020-01-01"))
    deliveries = [
        [old, (2, None, None, at("2022-01-01"))],
        [old] * 50 + [(3, 1, "bad bad", at("2020-01-01"))],
    ]
    for rows in deliveries:
        spark.createDataFrame(rows, schema).write.parquet(feed, mode="append")
        stream = spark.readStream.schema(schema).parquet(feed)
        days = track_daily_sentiment(stream, lexicon, str(tmp_path / "out"))
    assert [row[1:] for row in collect_sorted_tuples(days)] == [
        (2, 1, 2, 0),
        (1, 0, 0, 0),
    ]


def test_released_comments_stop_waiting(spark, tmp_path):
    store = RelevantCommentStore(spark, str(tmp_path))
    first = [make_post(1, "it's late", comment="a"), make_post(2, "never", comment="b")]
    for batch, rows in enumerate([first, [make_post(3, "it's late", title="sp500")]]):
        store.apply(spark.createDataFrame(rows, SCHEMAS["posts"]), batch)
    assert collect_sorted_tuples(store.read().select("row_idx")) == [(1,)]
    assert collect_sorted_tuples(store.waiting().select("row_idx")) == [(2,)]


def test_a_batch_opens_only_the_months_that_it_affects(spark, tmp_path, monkeypatch):
    opened, scan = [], Table._scan

    def recording(table, folders):
        rows = scan(table, folders)
        opened[-1].update(file for file in rows.inputFiles() if "/month=" in file)
        return rows

    monkeypatch.setattr(Table, "_scan", recording)
    corpus = CorpusStore(spark, f"{tmp_path}/corpus")
    prices = PriceStore(spark, f"{tmp_path}/prices")
    for batch in range(6):
        time = at("2020-01-15") + timedelta(days=92 * batch)
        posts = [
            make_post(
                2 * batch, f"thread {batch}", comment="early", time=time.isoformat()
            ),
            make_post(2 * batch + 1, f"thread {batch - 1}", title="SP500"),
        ]
        opened.append(set())
        corpus.apply(spark.createDataFrame(posts, SCHEMAS["posts"]), batch)
        fetch = [("A", time.date(), 2.0**batch, time)]
        prices.apply(spark.createDataFrame(fetch, SCHEMAS["stock_prices"]), batch)
    assert [len(files) for files in opened] == [0, 3, 3, 3, 3, 3]
    assert corpus.read().count() == 5
    assert collect_sorted_tuples(prices.read().select("pct_change")) == [
        (None,),
        *[(100.0,)] * 5,
    ]
