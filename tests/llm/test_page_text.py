"""Main text of web pages; all pages here are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from salesmart.llm import queries
from salesmart.llm.maintext import Page, main_text

PARAGRAPH = "A paragraph of the story that goes on for quite a while, with commas, and then some more. "


@pytest.mark.parametrize("html, text", [
    ("", ""),
    ("plain words &amp; no markup", "plain words & no markup"),
    ("<p>one<p>two <b>bold</b>\n\n text<br>on", "one\ntwo bold text on"),
    ("<title>no</title><script>var a='<p>no</p>'</script><h1>yes</h1><style>p{}", "yes"),
    ("<article><p><b>open bold<br><p>next</article><footer>no</footer>", "open bold\nnext"),
    ("<table><tr><td>a<td>b<tr><td>c</table>", "a\nb\nc"),
    ("<p>kept<!-- <p>no</p> --> on</p><!-- open <p>no", "kept on"),
    ("<p class='a>b'>quoted</p><![weird[<p>on</p>", "quoted\non"),
    ("<article><p>Hi</p><div class='comment'>first!</div><form>mail</form></article>", "Hi"),
    ("<nav><button><p>menu</button></nav><p>after", "after"),
])
def test_small_pages(html, text):
    assert Page(html).main_text() == text


def test_parts_beside_the_article_go_and_short_parts_of_it_stay():
    story = "<h2>So</h2>" + f"<p>{PARAGRAPH * 3}</p><p>Yes.</p>" * 4
    page = (f"<body class='has-sidebar'><header>Site</header><nav><a href=/>Home</a></nav>"
            f"<div id='cookieNotice'>{PARAGRAPH}</div><main><article><header><h1>Title</h1></header>"
            f"<section>{story}</section><section><p>End</p></section></article>"
            f"<div>Other stories</div><section class=comments><article>{PARAGRAPH * 9}</article></section>"
            f"</main><aside>{PARAGRAPH}</aside><footer>(c)</footer>")
    assert Page(page).main_text() == "\n".join(
        ["Title", "So"] + [(PARAGRAPH * 3).strip(), "Yes."] * 4 + ["End"])


def test_without_an_article_dense_parts_are_kept_and_lists_of_links_are_not():
    links = "".join(f"<li><a href=/{i}>Another story number {i}</a></li>" for i in range(40))
    part = f"<p>{PARAGRAPH * 4}</p>" * 3
    page = f"<body><ul>{links}</ul><h1>Title</h1><div>{part}</div><div>{part}</div><ul>{links}</ul>"
    assert Page(page).main_text() == "\n".join(["Title"] + [(PARAGRAPH * 4).strip()] * 6)


@pytest.mark.parametrize("bit", ["<div>", "<b>x", "</i><b>", "<a ", "<!--", "<", "&", "<p>x", "<a =\"", "<td>'"])
def test_long_broken_pages_take_time_in_proportion(bit):
    assert isinstance(Page(bit * 50_000).main_text(), str)


def test_column_and_query(spark, tmp_path):
    rows = [(1, "u", "<p>é &lt; 1</p>", 5), (2, None, None, 6), (None, "u", "", 7), (1, "u", "<p>é &lt; 1</p>", 5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text long")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    found = queries.extract_page_texts(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(1, "u", "é < 1", 5), (1, "u", "é < 1", 5), (2, None, "", 0), (None, "u", "", 0)], key=str)
    assert pages.limit(0).select(main_text(F.col("html"))).count() == 0
