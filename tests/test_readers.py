"""Upload line readers, review blocks, product pages and JSON forms on hand-built inputs."""

import json

from pyspark.sql import functions as F

from shelfwise.functions import json as js
from shelfwise.sources import pages as pg
from shelfwise.sources import uploads as up

LINES_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"


def _lines(spark, name, lines):
    return spark.createDataFrame([(name, i + 1, t) for i, t in enumerate(lines)], LINES_SCHEMA)


def test_rating_lines(spark):
    # Made up for the test: good lines and deliberately broken ones.
    lines = _lines(spark, "ratings-1.csv", [
        "1,2,3.5", "1,2", "1,2,3,4", "1,2,x", "user,product,score", "1,,3", "1,2,3,",
        "1,2,NaN", "", "\r", "7,8,2.0\r", " 1,2,3", "99999999999999999999,1,1", "-5,6,1e1", "1,2,inf",
    ])
    got = {r["line_no"]: r for r in up.read_rating_files(lines).collect()}
    assert 9 not in got and 10 not in got  # blank lines yield no row
    valid = {n for n, r in got.items() if r["valid"]}
    assert valid == {1, 11, 14}
    assert (got[11]["user_id"], got[11]["product_id"], got[11]["rating"]) == (7, 8, 2.0)
    assert got[14]["rating"] == 10.0 and got[14]["user_id"] == -5
    assert got[2]["user_id"] is None


def test_product_lines_cut_name_at_first_comma(spark):
    # Made up for the test.
    lines = _lines(spark, "products-1.csv", ["5,pan, large", "6,", "x,bad", "7", "8,Größe, blue,9"])
    got = {r["line_no"]: r for r in up.read_product_files(lines).collect()}
    assert (got[1]["product_id"], got[1]["product_name"], got[1]["valid"]) == (5, "pan", True)
    assert (got[2]["product_name"], got[2]["valid"]) == ("", True)
    assert not got[3]["valid"] and not got[4]["valid"]
    assert got[5]["product_name"] == "Größe"


def test_string_id_readers(spark):
    # Made up for the test.
    keyed = _lines(spark, "keyed-1.csv", ["U1,P1,4.0", "U1,,4.0", "a,b,c,1"])
    items = _lines(spark, "items-1.csv", ["P9,U2,2.5"])
    colon = _lines(spark, "ratings-1.dat", ["U3::P3::1", "U3:P3:1", "a:::b::2"])
    k = {r["line_no"]: r for r in up.read_keyed_rating_files(keyed).collect()}
    assert k[1]["valid"] and not k[2]["valid"] and not k[3]["valid"]
    i = up.read_item_first_rating_files(items).first()
    assert (i["user_key"], i["product_key"], i["rating"]) == ("U2", "P9", 2.5)
    c = {r["line_no"]: r for r in up.read_double_colon_rating_files(colon).collect()}
    assert (c[1]["user_key"], c[1]["product_key"], c[1]["rating"]) == ("U3", "P3", 1.0)
    assert not c[2]["valid"]
    assert (c[3]["user_key"], c[3]["product_key"]) == ("a", ":b")


# Made up for the test: a product page with an entity, nested markup and two images.
PAGE = (
    '<span id="productTitle">Salt &amp; pepper <b>mill</b></span>\n'
    '<div id="main-image-container"><div><img src="a.jpg"><img src="b.jpg"></div></div>\n'
    '<div id="feature-bullets"><div>Steel</div><div>Oak</div></div>'
)


def test_page_parts():
    title, image, desc, err = pg.extract_page(200, PAGE)
    assert (title, image, err) == ("Salt & pepper mill", "a.jpg", None)
    assert desc == PAGE.split("\n")[2]
    no_desc = "\n".join(PAGE.split("\n")[:2])
    assert pg.extract_page(200, no_desc)[2] == ""
    assert pg.extract_page(404, PAGE)[3] == "status"
    assert pg.extract_page(200, None)[3] == "status"
    assert pg.extract_page(200, PAGE.split("\n")[1])[3] == "no title"
    assert pg.extract_page(200, PAGE.split("\n")[0])[3] == "no image"
    # A script naming the title id, an unclosed tag and a stray end tag must not confuse the scan.
    messy = ('<script>var x = "<span id=\\"productTitle\\">fake</span>";</script>'
             '<span id="productTitle">\n Real&nbsp;Title <br></span></p>'
             '<div id="main-image-container"><img alt="none"><img src="c.jpg"></div>')
    assert pg.extract_page(200, messy)[:2] == ("Real Title", "c.jpg")


def test_pages_job(spark):
    pages = spark.createDataFrame(
        [("X1", "u1", 200, PAGE), ("X2", "u2", 503, None)],
        "product_key STRING, url STRING, status INT, html STRING",
    ).withColumn("fetched_at", F.current_timestamp())
    got = {r["product_key"]: r for r in pg.extract_product_pages(pages).collect()}
    assert got["X1"]["title"] == "Salt & pepper mill" and got["X1"]["error"] is None
    assert got["X2"]["error"] == "status" and got["X2"]["title"] is None


def test_json_objects_round_trip(spark):
    # Made up for the test: names with quotes, a backslash, unicode and a null.
    rows = spark.createDataFrame(
        [(1, 'say "hi"\\', "4.9"), (2, "Größe 😊", "5.0"), (3, None, "1.0")],
        "rank INT, product_name STRING, score_text STRING",
    )
    out = rows.select("rank", js.result_json().alias("json"), js.result_json(pretty=True).alias("pretty"))
    for r in out.collect():
        assert json.loads(r["json"]) == json.loads(r["pretty"])
    back = js.results_from_json(out, "json").orderBy("rank").collect()
    assert [(r["product_name"], r["score_text"], r["error"]) for r in back] == [
        ('say "hi"\\', "4.9", None), ("Größe 😊", "5.0", None), (None, None, "field")]


def test_json_numeric_form(spark):
    rows = spark.createDataFrame([("kettle", 5.3105), ("pan", 4.0)], "product_name STRING, prediction DOUBLE")
    out = [r[0] for r in rows.select(js.result_json_numeric()).collect()]
    assert out == ['{"productId":"kettle","nooforders":5.3}', '{"productId":"pan","nooforders":4.0}']


def test_json_strict_reader_and_arrays(spark):
    texts = spark.createDataFrame([
        (1, '[{"productId":"kettle","nooforders":"4.9","x":1},7,{"productId":"whisk","nooforders":4.9},'
            '{"productId":"ladle"}]'),
        (2, "[]"),
        (3, '{"productId":"kettle","nooforders":"4.9"}'),
        (4, "[{"),
    ], "id INT, text STRING")
    arr = js.results_from_json_array(texts, "text", ["id"]).collect()
    by_id = {}
    for r in arr:
        by_id.setdefault(r["id"], []).append(r)
    assert [(r["pos"], r["product_name"]) for r in by_id[1]] == [(0, "kettle")]
    assert 2 not in by_id
    assert by_id[3][0]["error"] == "array" and by_id[4][0]["error"] == "json"
    single = {r["id"]: r["error"] for r in js.results_from_json(texts, "text").collect()}
    assert single == {1: "object", 2: "object", 3: None, 4: "json"}


def test_json_array_keeps_rank_order(spark):
    rows = spark.createDataFrame([(1, 2, "b", "4.0"), (1, 1, "a", "5.0"), (2, 1, None, "1.0")],
                                 "request_id BIGINT, rank INT, product_name STRING, score_text STRING")
    out = {r["request_id"]: json.loads(r["json"]) for r in js.results_to_json_array(rows, ["request_id"]).collect()}
    assert out[1] == [{"productId": "a", "nooforders": "5.0"}, {"productId": "b", "nooforders": "4.0"}]
    assert out[2] == [{"productId": None, "nooforders": "1.0"}]
