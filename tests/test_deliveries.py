"""Delivered text files, exact film ranking and text output."""

import numpy as np
from types import SimpleNamespace

from loomwork.operators import recommend
from loomwork.sources import deliveries, points, sinks


def lines(spark, *texts):
    return spark.createDataFrame([(k, 1, t) for k, t in enumerate(texts)], "line_no long, delivery long, line string")


def test_viewer_and_film_lines(spark):
    good, bad = deliveries.parse_viewers(lines(spark, '7|24|M|"a|""b"""|9', "8|", 'x|1', '9|"open|M|a|1', '10|a"b|"c"d|e', "", "+5|| M"))
    assert [tuple(r)[2:] for r in good.orderBy("line_no").collect()] == [(7, "24", "M", 'a|"b"', "9"), (8, None, None, None, None), (5, None, " M", None, None)]
    assert {r.line_no for r in bad.collect()} == {2, 3, 4, 5}
    good, bad = deliveries.parse_films(lines(spark, "1|Été (1999)|x||u|0|1", " |a", "|a", 'k'))
    assert [tuple(r)[2:] for r in good.orderBy("line_no").collect()] == [("1", "Été (1999)", "x", None, "u"), ("k", None, None, None, None)]
    assert bad.count() == 2


def test_rating_lines(spark):
    good, bad = deliveries.parse_ratings(lines(spark, "1\t2\t9\t5\tmore", "1\t2\t3", "a\t 2\t4.0\t99999999999", '"1"\t2\t-3\t4'))
    assert [tuple(r)[2:] for r in good.orderBy("line_no").collect()] == [(1, 2, 9, 5), (None, None, None, None), (None, 2, -3, 4)]
    assert [r.line_no for r in bad.collect()] == [1]


def test_ties_go_to_the_smallest_film(spark):
    factors = lambda rows: spark.createDataFrame(rows, "id int, features array<float>")
    model = SimpleNamespace(userFactors=factors([(u, [1.0, 0.5]) for u in range(3)]), itemFactors=factors([(i, [2.0, 1.0]) for i in range(40)] + [(99, [3.0, 0.0])]))
    found = recommend.top_k(model, 3).orderBy("user_id", "rank").collect()
    assert [(r.user_id, r.movie_id) for r in found] == [(u, i) for u in range(3) for i in (99, 0, 1)]
    assert np.isclose(found[1].score, 2.5)


def test_huge_point_index_is_quarantined(spark):
    good, bad = points.parse_points(lines(spark, "1 99999999999:2", "1 2:3").drop("delivery"))
    assert good.count() == 1 and bad.count() == 1


def test_null_stays_an_empty_field(spark, tmp_path):
    sinks.write_text_lines(spark.createDataFrame([(None, 1.5)], "x double, y double"), str(tmp_path / "out"), "x", "y")
    assert [r.value for r in spark.read.text(str(tmp_path / "out")).collect()] == [",1.5"]
