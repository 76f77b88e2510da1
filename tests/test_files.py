"""Tests for loading and exporting delimited files. All data, valid or malformed, is synthetic."""

import csv
import io
import random
from datetime import date

import pytest
from pyspark.sql.functions import count_distinct

from tests.odd_rows import (
    HEADLINE_HEADER,
    NOON,
    EDGE_CASE_ROWS,
    POST_HEADER,
    make_headline_line,
)
from tests.support import collect_sorted_tuples
from textsignal.core.session import session_settings
from textsignal.sources import landing
from textsignal.sources.headline_files import (
    headline_target,
    load_headline_files,
    parse_headlines,
)
from textsignal.sources.post_files import (
    load_post_files,
    parse_posts,
    post_target,
    write_post_files,
)
from textsignal.sources.tables import HEADLINE_COLUMNS, SCHEMAS

TINY_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
}


def generate_random_texts(count, alphabet, seed=0):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(count)]


def to_csv_bytes(header, rows, delimiter):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter).writerows(rows)
    return f"{header}\r\n{buffer.getvalue()}".encode()


def test_headline_fields_round_trip_through_csv_quoting(spark, tmp_path):
    rows = [generate_random_texts(25, 'a ,""\\#\té\uffff', seed) for seed in range(100)]
    csv_path = tmp_path / "ACME.news.csv"
    csv_path.write_bytes(
        to_csv_bytes(HEADLINE_HEADER, [["2015-01-01", "1", *row] for row in rows], ",")
    )
    with session_settings(spark, TINY_SPLITS_CONF):
        loaded_df = load_headline_files(spark, str(csv_path), str(tmp_path / "out"))
    assert collect_sorted_tuples(
        loaded_df.select(*HEADLINE_COLUMNS).fillna("")
    ) == sorted(map(tuple, rows))
    metadata_df = loaded_df.select("file_name", "symbol", "day", "label").distinct()
    assert collect_sorted_tuples(metadata_df) == [
        ("ACME.news.csv", "ACME", date(2015, 1, 1), 1)
    ]


def test_single_multiline_file_is_parsed_in_parallel(spark, tmp_path):
    comments = [*generate_random_texts(400, 'a ¥""\\\n\n\uffff'), "a line\n" * 400]
    rows = [
        [row_idx, "t", "", comment, "", "", "", ""]
        for row_idx, comment in enumerate(comments)
    ]
    csv_path = tmp_path / "posts.csv"
    csv_path.write_bytes(
        to_csv_bytes(POST_HEADER, rows, "¥") + '0¥t¥¥"cut\n1¥t¥¥off¥¥¥¥\n'.encode()
    )
    with session_settings(spark, TINY_SPLITS_CONF):
        assert (
            landing.read_lines(spark, str(csv_path)).select("block").distinct().count()
            > 10
        )
        loaded_df = load_post_files(spark, str(csv_path), str(tmp_path / "out"))
    assert collect_sorted_tuples(
        loaded_df.select("row_idx", "comment_text").fillna("")
    ) == list(enumerate(comments))
    quarantined_df = post_target(spark, str(tmp_path / "out")).quarantined()
    assert collect_sorted_tuples(quarantined_df) == [
        ("posts.csv", "unclosed_quote", '0¥t¥¥"cut', 2)
    ]


@pytest.mark.parametrize("splits", [{}, TINY_SPLITS_CONF], ids=["whole", "split"])
def test_quotes_in_unquoted_fields_are_literal_as_in_python_csv(
    spark, tmp_path, splits
):
    unquoted = [f"x{text}" for text in generate_random_texts(300, 'a "')]
    quoted = [
        '"' + text.replace('"', '""') + '"'
        for text in generate_random_texts(300, 'a¥"\n')
    ]
    comments = random.Random(1).sample(unquoted + quoted, 600)
    body = "".join(
        f"{row_idx}¥t¥¥{comment}¥¥¥¥\n" for row_idx, comment in enumerate(comments)
    )
    unclosed_record = '0¥t¥¥"cut\n' + "1¥t¥¥off¥¥¥¥\n" * 200
    content = "\n" * 1500 + f"{POST_HEADER}\n{body}{unclosed_record}"
    (tmp_path / "posts.csv").write_bytes(content.encode())
    with session_settings(
        spark, splits | {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        loaded_df = load_post_files(
            spark, str(tmp_path / "posts.csv"), str(tmp_path / "out")
        )
    expected = [
        (int(row[0]), row[3]) for row in csv.reader(io.StringIO(body), delimiter="¥")
    ]
    assert (
        collect_sorted_tuples(loaded_df.select("row_idx", "comment_text").fillna(""))
        == expected
    )
    quarantined_df = post_target(spark, str(tmp_path / "out")).quarantined()
    assert collect_sorted_tuples(quarantined_df) == [
        ("posts.csv", "unclosed_quote", '0¥t¥¥"cut', 201)
    ]


def test_records_within_one_block_are_not_materialized_or_shuffled(
    spark, tmp_path, capsys
):
    (tmp_path / "posts.csv").write_bytes(f'{POST_HEADER}\n1¥t¥¥"a\nb"¥¥¥¥'.encode())
    parse_posts(landing.read_lines(spark, str(tmp_path)), str(tmp_path)).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan text") == 1
        and "Exchange" not in plan
        and "RDD" not in plan
    )


def test_bad_records_are_quarantined_with_reason_and_reload_is_idempotent(
    spark, tmp_path
):
    partition_dir = tmp_path / "in" / "symbol=ACME"
    output_dir = str(tmp_path / "out")
    partition_dir.mkdir(parents=True)
    bad_date = make_headline_line("2015-02-30", "up")
    bad_label = make_headline_line("2015-01-01", "up")
    valid_line = make_headline_line("2015-01-02")
    lines = [HEADLINE_HEADER, '2015-01-01,1,"open', bad_date, bad_label, valid_line]
    (partition_dir / "mixed file.csv").write_text("\n".join(lines))
    (partition_dir / "no bytes.csv").touch()
    (partition_dir / "page.csv").write_text(f"<html>\n{HEADLINE_HEADER}\n{valid_line}")
    for _ in range(2):
        loaded_df = load_headline_files(
            spark, str(partition_dir.parent), output_dir, list_empty_files=True
        )
    assert collect_sorted_tuples(loaded_df.select("symbol", "day", "label")) == [
        ("ACME", date(2015, 1, 2), None)
    ]
    assert collect_sorted_tuples(
        headline_target(spark, output_dir).quarantined().drop("n_lines")
    ) == [
        ("mixed file.csv", "bad_date", bad_date),
        ("mixed file.csv", "bad_label", bad_label),
        ("mixed file.csv", "malformed", '2015-01-01,1,"open'),
        ("no bytes.csv", "empty_file", ""),
        ("page.csv", "bad_header", "<html>"),
    ]


def test_exported_posts_round_trip(spark, tmp_path):
    texts = [text or None for text in generate_random_texts(300, 'a ¥""\\\n#,🚀\uffff')]
    rows = [(0, "t", text, text, NOON, "2022-05-04", -1.25e-7, None) for text in texts]
    posts_df = spark.createDataFrame(rows, SCHEMAS["posts"])
    write_post_files(posts_df.limit(1), str(tmp_path / "files"))
    write_post_files(posts_df, str(tmp_path / "files"))
    loaded_df = load_post_files(spark, str(tmp_path / "files"), str(tmp_path / "out"))
    assert collect_sorted_tuples(
        loaded_df.drop("file_name", "row_idx")
    ) == collect_sorted_tuples(posts_df.drop("row_idx"))
    assert loaded_df.agg(count_distinct("row_idx")).first()[0] == len(rows)


def test_restore_files_preserves_long_and_special_character_names(spark, tmp_path):
    files = EDGE_CASE_ROWS["headline_files"]
    archive_df = spark.createDataFrame(files, SCHEMAS["headline_files"])
    landing_dir = landing.restore_files(archive_df, str(tmp_path), ["symbol"])
    parsed_df = parse_headlines(landing.read_lines(spark, landing_dir), landing_dir)
    assert collect_sorted_tuples(
        parsed_df.select("file_name", "symbol").distinct()
    ) == sorted(f[:2] for f in files)


def test_partition_discovery_uses_one_task_per_core(spark, tmp_path):
    sc = spark.sparkContext
    n_partitions = 40 + 2 * sc.defaultParallelism
    for delivery_id in range(n_partitions):
        partition_dir = tmp_path / f"delivery={delivery_id}"
        partition_dir.mkdir()
        (partition_dir / "posts.csv").write_text(str(delivery_id))
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    original_value = spark.conf.get(conf_key, None)
    sc.setLocalProperty("spark.jobGroup.id", str(tmp_path))
    try:
        lines_df = landing.read_lines(spark, str(tmp_path))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(int(row.line) for row in lines_df.collect()) == list(
        range(n_partitions)
    )
    tracker = sc.statusTracker()
    (job_id,) = tracker.getJobIdsForGroup(str(tmp_path))
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks == sc.defaultParallelism
    assert spark.conf.get(conf_key, None) == original_value
