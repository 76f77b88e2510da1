"""Test that a line is removed if and only if it occurs on enough distinct sites."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from tests.llm.support import documents, with_conflicting_columns
from tests.support import collect_sorted_tuples
from textsignal.core import joins
from textsignal.llm.boilerplate import (
    merge_sketches,
    remove_boilerplate,
    build_site_sketches,
    find_boilerplate_lines,
)


def make_pages(n_sites):
    """Build one page per site, with line n occurring on n sites.

    The first site also gets extra pages that repeat a site-specific footer.
    """
    rng = random.Random(n_sites)
    site_lines = defaultdict(list)
    for site_count in range(1, n_sites + 1):
        for site in rng.sample(range(n_sites), site_count):
            prefix = rng.choice(["", " \t"])
            suffix = rng.choice(["", "\r"])
            site_lines[site].append(f"{prefix}line {site_count}{suffix}")
    rows = [
        (site, "\n".join([*page, ""]), "en", f"site{site}")
        for site, page in site_lines.items()
    ]
    return rows + [
        (n_sites + n, "our own footer", "en", "site0") for n in range(n_sites)
    ]


@pytest.mark.parametrize("sites, min_sites", [(30, 10), (30, 2), (600, 400)])
def test_removal_matches_exact_site_counts(spark, sites, min_sites):
    rows, expected = make_pages(sites), []
    for doc_id, text, *_ in rows:
        lines = text.split("\n")
        retained = [
            line
            for line in lines
            if "line" not in line or int(line.split()[1]) < min_sites
        ]
        expected.append(
            (doc_id, "\n".join(retained), len(lines), len(lines) - len(retained))
        )
    cleaned = remove_boilerplate(documents(spark, rows), min_sites)
    assert collect_sorted_tuples(
        cleaned.select("doc_id", "text", "n_lines", "n_removed")
    ) == sorted(expected)


def test_merged_sketches_need_exact_counts_only_near_threshold(spark):
    docs = documents(spark, make_pages(30))
    sketches = (
        build_site_sketches(docs.filter(col("doc_id") % 2 == parity))
        for parity in (0, 1)
    )
    result = find_boilerplate_lines(docs, merge_sketches(*sketches)).select(
        "sites", "exact"
    )
    assert collect_sorted_tuples(result) == [
        (n_sites, n_sites <= 11) for n_sites in range(10, 31)
    ]


@pytest.mark.usefixtures("no_broadcasts")
def test_shuffle_join_salts_hot_line_hash(spark, monkeypatch):
    results, original = [], joins.hot_keys
    monkeypatch.setattr(
        joins, "hot_keys", lambda *args: results.append(original(*args)) or results[-1]
    )
    rows = [
        (n, f"menu\nown {n}\nseen {n // 10}", "en", f"site{n % 50}")
        for n in range(3000)
    ]
    cleaned = remove_boilerplate(documents(spark, rows))
    assert collect_sorted_tuples(cleaned.select("doc_id", "text")) == [
        (n, f"own {n}") for n in range(3000)
    ]
    assert results[-1].filter(col("line_hash") == xxhash64(lit("menu"))).count() == 1


def test_edge_case_rows(spark):
    unique_lines = [f"own {n}" for n in range(40_000)]
    rows = [
        (1, None, None, "a"),
        (2, "", None, "a"),
        (3, "\nmenu\n".join(unique_lines), None, "a"),
        (None, "menu\n\nunplaced", None, None),
        (4, "unplaced\nmenu", None, None),
        (4, "menu", None, "b"),
        (4, "menu", None, "b"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "line_hash", "doc", "lines", "n_lines"
    )
    cleaned = remove_boilerplate(docs, 3).select(
        "doc_id", "text", "n_lines", "n_removed", "doc"
    )
    assert collect_sorted_tuples(cleaned) == [
        (None, "\nunplaced", 3, 1, "clash"),
        (1, None, 0, 0, "clash"),
        (2, "", 1, 0, "clash"),
        (3, "\n".join(unique_lines), 79_999, 39_999, "clash"),
        (4, "", 1, 1, "clash"),
        (4, "", 1, 1, "clash"),
        (4, "unplaced", 2, 1, "clash"),
    ]


def test_empty_table(spark):
    assert remove_boilerplate(documents(spark, [])).collect() == []
