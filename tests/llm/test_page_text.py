"""Main text of made-up pages: marked and unmarked articles, other parts of a page, and broken markup."""

import pytest

from shelfwise.llm.page_text import extract_main_text, main_text

STORY = "<p>The river rose again, and the town moved its market. Nobody was surprised.<p>Stalls stood uphill, in rain and wind, until May came."
TEXT = "The river rose again, and the town moved its market. Nobody was surprised. Stalls stood uphill, in rain and wind, until May came."


@pytest.mark.parametrize("page, text", [
    (f"<nav><a href=/>Home</a></nav><article><h1>Flood &amp; fair</h1>{STORY}</article><footer>Imprint, terms, and so on.</footer>", f"Flood & fair {TEXT}"),
    (f"<div class=cookie-notice>We use cookies, like everyone.</div><main>{STORY}<form>Name, please: <input></form></main>", TEXT),
    (f"<body class=has-sidebar><div id=page><div class=post><div class=post-header><h1>Fair</h1></div>{STORY}<ul><li>fish<li>bread</ul></div>"
     "<div class=sidebar>Weather, traffic, and more.</div><div class=x7>Buy now!</div></div>", f"Fair {TEXT} fish bread"),
    (f"<article><header><h1>Fair</h1><span>by A. Writer</span></header>{STORY}</article><article class=comment><p>Lovely story, thank you so much!</article>", f"Fair {TEXT}"),
    (f"<div class=text>{STORY}</div><section id=comments><p>I was there, and it was colder than that.</p></section>", TEXT),
    (f"<article>{STORY}<script>if (a < b) '<p>no</p>'</script><style>p {{}}</style><!-- <p>no --><div class=ad>Boots, cheap.</div><table><tr><td>1<td>2<tr><td>3</table>", f"{TEXT} 1 2 3"),
    ("<article><p><b>bold<br><p>wo<i>rd</i>s &nbsp; x</div></b></nope></article", "bold words x"),
    ("<p>a < b<!-- <p>never closed", "a < b"), ("<p>a <", "a <"),
    ("<nav>Home</nav>", ""), ("", ""), (None, ""), ("no markup", "no markup"),
])
def test_article_alone_is_kept(page, text):
    assert main_text(page) == text


def test_long_and_deep_pages():
    assert main_text("<article>" + "<p>One, two.</p>" * 20_000) == " ".join(["One, two."] * 20_000)
    assert main_text("<div>" * 20_000 + "deep" + "</x></p>" * 1000) == "deep"


def test_columns_and_rows_stay(spark):
    rows = [(1, "u", f"<article>{STORY}</article>", "old"), (1, "u", f"<article>{STORY}</article>", "old"), (None, None, None, None)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_main_text(table)
    assert found.columns == ["page_id", "url", "text"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([(1, "u", TEXT), (1, "u", TEXT), (None, None, "")], key=repr)
    assert extract_main_text(table.where("page_id > 5")).count() == 0
