"""Values at the edges of each format and formula: line ends, zero totals, exact rounding, odd markup."""

import datetime as dt
from decimal import Decimal

import pytest

from shelfwise.operators.catalog import attach_product_names
from shelfwise.operators.prepare import encode_keys, unseen_candidates
from shelfwise.operators.ranking import score_share
from shelfwise.operators.shop import customer_segmentation, profitability
from shelfwise.sources.pages import extract_page
from shelfwise.sources.uploads import read_rating_files


def _lines(spark, *lines):
    return spark.createDataFrame([("ratings-1.csv", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no bigint, line string")


def test_carriage_returns_inside_fields_are_invalid(spark):
    # Made-up lines: only one carriage return at the very end belongs to the line end.
    rows = read_rating_files(_lines(spark, "1,2,3.5", "1,2,3.5\r", "1,2,3.5\r\r", "1\r,2,3.5", "1,2\n,3.5")).orderBy("line_no").collect()
    assert [r["valid"] for r in rows] == [True, True, False, False, False]


@pytest.mark.parametrize("use", [lambda df: df.count(), lambda df: df.select("user_id").collect()])
def test_strict_reading_fails_whatever_is_selected(spark, use):
    bad = read_rating_files(_lines(spark, "1,2,3.5", "1,2"), strict=True)
    with pytest.raises(Exception, match="invalid line 2"):
        use(bad)


def test_unknown_keys_fail_even_when_only_counted(spark):
    rows = spark.createDataFrame([("u", "p")], "user_key string, product_key string")
    known, none = spark.createDataFrame([("u", 0)], "key string, idx int"), spark.createDataFrame([], "key string, idx int")
    with pytest.raises(Exception, match="unknown product key"):
        encode_keys(rows, known, none).count()
    with pytest.raises(Exception, match="no catalog row"):
        attach_product_names(spark.createDataFrame([(1,)], "product_id bigint"),
                             spark.createDataFrame([], "product_id bigint, product_name string"), strict=True).count()


def test_scores_that_cancel_out_have_no_share(spark):
    rows = spark.createDataFrame([(0.1,), (0.2,), (-0.3,)], "score double")
    assert [r["share_pct"] for r in score_share(rows).collect()] == [None, None, None]


@pytest.mark.parametrize("price, cost, margin", [("20000.05", "15999.04", 20.0), ("8.00", "7.99", 0.13), ("8.00", "8.01", -0.13), ("0.00", "1.00", None)])
def test_margin_is_rounded_once(spark, price, cost, margin):
    line = spark.createDataFrame([(1, 1, Decimal(price), Decimal(cost))], "product_id bigint, quantity int, unit_price decimal(10,2), unit_cost decimal(10,2)")
    catalog = spark.createDataFrame([(1, "a")], "product_id bigint, product_name string")
    assert profitability(line, catalog).first()["margin_pct"] == margin


def test_candidates_are_every_unnamed_product(spark):
    asked = dt.datetime(2025, 1, 1)
    requests = spark.createDataFrame([(i, i % 3, 4.0, asked) for i in range(50)], "request_id bigint, product_id bigint, rating double, asked_at timestamp")
    catalog = spark.createDataFrame([(0,), (1,), (2,)], "product_id bigint")
    rows = {tuple(r) for r in unseen_candidates(requests, catalog).collect()}
    assert rows == {(i, p) for i in range(50) for p in range(3) if p != i % 3}


def test_odd_markup_keeps_the_title():
    image = '<div id="main-image-container"><img src="i.png"></div>'
    marked = f'<p><![foo[ bar ]]></p><span id="productTitle">A</span>{image}'
    repeated = f'<span id="productTitle" id="other">A</span>{image}'
    assert [extract_page(200, html)[0] for html in (marked, repeated)] == ["A", "A"]


def test_shares_round_the_exact_quotient_once(spark):
    rows = spark.createDataFrame([(1, 4.6), (1, 11.4), (2, -1.0), (2, 4.0)], "list_id int, score double")
    shares = sorted((r["list_id"], r["share_pct"]) for r in score_share(rows, ["list_id"]).collect())
    assert shares == [(1, 28.8), (1, 71.3), (2, -33.3), (2, 133.3)]


def test_equal_shoppers_are_all_loyal(spark):
    rows = [(user, 1, score) for user in (1, 2, 3) for score in (3.5, 4.0, 3.5, 4.0, 3.5)]
    ratings = spark.createDataFrame(rows, "user_id long, product_id long, rating double")
    catalog = spark.createDataFrame([(1, "lamp")], "product_id long, product_name string")
    assert {r["segment"] for r in customer_segmentation(ratings, catalog, "lamp").collect()} == {"loyal"}


def test_empty_and_self_closed_elements_hold_their_ids():
    image = '<div id="main-image-container"><img src="i.jpg"></div>'
    assert extract_page(200, f'<input id="productTitle"><span id="productTitle">B</span>{image}')[3] == "no title"
    assert extract_page(200, f'<span id="productTitle"/>A</span>{image}')[:2] == ("A", "i.jpg")
