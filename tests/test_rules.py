"""Cleaning rules, parsers and feature transforms on small hand-made rows and against brute force."""

from __future__ import annotations

import csv
import io
import math
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from loomwork.functions import text
from loomwork.operators import features, ordered, profile
from loomwork.sources import pages, points


def _one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_release_year_edge_cases(spark):
    df = _one_col(spark, ["01-Jan-1995", "95", "x 995", "unknown", "", None, "3/9/1995", "1995 "])
    got = [r[0] for r in df.select(text.release_year("v")).collect()]
    assert got == [1995, 95, 1900, 1900, 1900, 1900, 1995, 1900]


def test_clean_rating_edge_cases(spark):
    # Non-ASCII digits and overflow must fall back to 1, as must decimals and padded text.
    df = _one_col(spark, ["4", "-2", "3.5", " 4", "99999999999", None, "+3", "٣"])
    got = [r[0] for r in df.select(text.clean_rating("v")).collect()]
    assert got == [4, -2, 1, 1, 1, 1, 3, 1]


def test_star_rating_only_accepts_trimmed_one_to_five(spark):
    df = _one_col(spark, ["5", " 3 ", "4.0", "+3", "0", "6", "", None, "x"])
    got = [r[0] for r in df.select(text.star_rating("v")).collect()]
    assert got == [5, 3, None, None, None, None, None, None, None]


def _python_fields(line: str) -> list[str]:
    """Quote-aware split written out by hand: tabs outside quotes separate fields."""
    fields, cur, inside = [], [], False
    for ch in line:
        if ch == '"':
            inside = not inside
            cur.append(ch)
        elif ch == "\t" and not inside:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quote_aware_split_matches_brute_force(spark, data_root, folder):
    path = f"{data_root}/{folder}/page_lines.parquet"
    lines = spark.read.parquet(path)
    got = {r.line_no: list(r.f) for r in lines.select("line_no", pages.quote_aware_fields("line").alias("f")).collect()}
    rows = duckdb.sql(f"SELECT line_no, line FROM '{path}'").fetchall()
    expected = {ln: _python_fields(line) for ln, line in rows}
    assert got == expected


def test_quote_aware_split_small_cases(spark):
    # Made-up lines: a tab inside quotes, doubled quotes, an empty quoted field and a trailing tab.
    lines = ['"a\tb"\t"c ""q"" d"\t""\tx', "plain\tline\t"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    got = [list(r.f) for r in df.select(pages.quote_aware_fields("line").alias("f")).orderBy("line_no").collect()]
    assert got == [["a\tb", 'c "q" d', "", "x"], ["plain", "line", ""]]
    # The same rows in the csv module's reading of tab-separated quoted text.
    parsed = next(csv.reader(io.StringIO(lines[0]), delimiter="\t", quotechar='"'))
    assert got[0] == parsed


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_libsvm_parse_matches_brute_force(spark, data_root, folder):
    path = f"{data_root}/{folder}/point_lines.parquet"
    parsed, rejected = points.parse_points(spark.read.parquet(path))
    number = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?\Z")
    expected = {}
    all_rows = duckdb.sql(f"SELECT line_no, line FROM '{path}'").fetchall()
    for line_no, line in all_rows:
        tokens = line.strip(" ").split()
        if not tokens or not number.match(tokens[0]):
            continue
        values, seen, ok = [0.0] * 12, set(), True
        for tok in tokens[1:]:
            key, sep, val = tok.partition(":")
            if not sep or not (key.isascii() and key.isdigit()) or not 1 <= int(key) <= 12:
                ok = False
                break
            if not number.match(val) or int(key) in seen:
                ok = False
                break
            seen.add(int(key))
            values[int(key) - 1] = float(val)
        if ok:
            expected[line_no] = (float(tokens[0]), values)
    got = {r.line_no: (r.label, list(r.features)) for r in parsed.collect()}
    assert got == expected
    assert rejected.count() + len(got) == len(all_rows)


def test_log_half_sums_fixture(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0, 4.0],), ([0.0] * 4,), ([-5.0, 1.0, 1.0, 1.0],)], "features array<double>")
    x, y = features.log_half_sums("features", 4)
    got = [(r[0], r[1]) for r in df.select(x, y).collect()]
    assert got[0] == pytest.approx((math.log(3), math.log(9)))
    assert got[1] == (0.0, 0.0)
    assert got[2][0] is None and got[2][1] == pytest.approx(math.log(3))


def test_standardize_fixture(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([2.0, 5.0],), ([3.0, 5.0],)], "features array<double>")
    got = sorted(tuple(r.features) for r in features.standardize(df).collect())
    assert got == [(-1.0, 0.0), (0.0, 0.0), (1.0, 0.0)]


def test_impute_and_median_fixtures(spark):
    films = spark.createDataFrame(
        [(str(i), "t", d, None, "u") for i, d in enumerate(["01-Jan-1900", "1990", "x", "1998", "1994"])],
        "id string, name string, date string, unknown string, url string",
    )
    imputed = {r.movie_id: (r.year, r.imputed) for r in profile.impute_year(films).collect()}
    assert imputed == {0: (1994.0, True), 1: (1990.0, False), 2: (1994.0, True), 3: (1998.0, False), 4: (1994.0, False)}
    assert profile.median_year(films).first().median_year == 1990.0
    empty = films.where("1 = 0")
    row = profile.median_year(empty).first()
    assert row.median_year is None and row.films == 0


def test_age_histogram_fixture(spark):
    viewers = spark.createDataFrame(
        [(i, a, "M", "x", "0") for i, a in enumerate(["0", "1", "5", "6", "85", "86", "abc", " 7", None])],
        "no long, age string, gender string, occupation string, zipCode string",
    )
    report = profile.viewer_profile_report(spark, viewers)
    bins = {int(r.label): r.value for r in report.where("section = 'age_bin'").collect()}
    assert len(bins) == 17
    assert bins[0] == 2 and bins[5] == 1 and bins[80] == 1
    assert sum(bins.values()) == 4


def test_running_totals_and_dense_index_match_python(spark):
    values = [(i, (i * 37) % 101) for i in range(500)]
    df = spark.createDataFrame(values, "k int, v int").repartition(7)
    got = {r.k: r.cum_v for r in ordered.running_totals(df, [F.col("k").asc()], ["v"]).collect()}
    acc, expected = 0, {}
    for k, v in sorted(values):
        acc += v
        expected[k] = acc
    assert got == expected
    words = spark.createDataFrame([(w,) for w in ["b", "a", "B", " a", "b", None, "é"]], "w string")
    idx = {r.w: r.idx for r in ordered.dense_index(words, "w").collect()}
    assert idx == {w: i for i, w in enumerate(sorted({" a", "B", "a", "b", "é"}))}
