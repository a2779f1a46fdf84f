"""Main text of pages. All pages are made up for the tests."""

import time

import pytest

from strata.llm import page_text

PAGES = "page_id long, url string, html string, text string"


def main_texts(spark, pages, partitions=3):
    rows = [(k, f"http://host.example.com/{k}", html, "mine") for k, html in enumerate(pages)]
    found = page_text.extract_text(spark.createDataFrame(rows, PAGES).repartition(partitions, "page_id")).collect()
    assert all(len(r.text) == r.n_chars for r in found)
    return [r.text for r in sorted(found)]


def test_template_texts_are_left_out(spark):
    page = ("<html><head><title>t</title></head><body><header>Site</header><div class='menu'>a</div><div><p>Read more on our "
            "site</p></div><div><h1>Title {0}</h1><p>Text&nbsp;{0} <b>bold</b><p>a &lt; {0}<script>'</p>'</script></div>"
            "<div id=comments><p>reader</p></div></body>")
    assert main_texts(spark, [page.format(k) for k in range(8)]) == [f"Title {k}\nText {k} bold\na < {k}" for k in range(8)]
    article = "<nav>x</nav><article><h1>A</h1>one<br>two<p>three</article><footer>f</footer>"
    assert main_texts(spark, [article, "", None, "<p", "<b>" * 3000]) == ["A\none two\nthree", "", "", "<p", ""]


@pytest.mark.parametrize("partitions", [1, 4, 64])
def test_template_does_not_depend_on_partitions(spark, partitions):
    """Flat, nested and very deep templates; every fourth page has an extra element before its text."""
    nested = "<div><div><p>Call us</p><ul><li>Terms</li></ul></div>{1}<section><p>Story {0}</p></section></div>"
    for page in ("<p>Call us</p>{1}<h2>Story {0}</h2><p>Terms</p>", nested, "<div>" * 60 + nested + "</div>" * 60):
        pages = [page.format(k, f"<div><h3>Extra {k}</h3></div>" if k % 4 == 0 else "") for k in range(150)]
        assert main_texts(spark, pages, partitions) == [f"Extra {k}\nStory {k}" if k % 4 == 0 else f"Story {k}"
                                                        for k in range(150)]


def test_copies_and_few_pages_make_no_template(spark):
    assert main_texts(spark, ["<p>same</p>"] * 20) == ["same"] * 20
    assert main_texts(spark, [f"<p>same</p><p>{k}</p>" for k in range(4)]) == [f"same\n{k}" for k in range(4)]


def test_simple_tree_matching_keeps_order_and_finds_the_largest_match():
    reference = page_text.shape_of(page_text.parse("<div><p>a</p></div><ul><li>b</li></ul><div><h1>c</h1><p>d</p></div>"))
    assert reference == "0:div 0:ul 0:div 1:p 2:li 3:h1 3:p"
    # A single div goes to the one with more equal nodes, and its table to the slot of the div.
    assert page_text.align(reference, "0:div 1:h1 1:table 1:p") == [0, 3, 6, 3, 7]
    assert page_text.align(reference, "0:ul 0:div") == [0, 2, 3]


def test_whole_pages_are_aligned(spark):
    """Menus, forms and the inside of articles are part of the tree, so they tell equal elements apart."""
    page = page_text.parse("<nav><ul><li>a</ul></nav><article><h1>b</h1><b><p>c</p></b><div class=ad>d</div></article>")
    assert page_text.shape_of(page) == "0:~nav 0:article 1:ul 2:h1 2:p 2:~div 3:li"
    menu, form = "<div><nav>m</nav><p>Welcome</p></div><hr>", "<div><form>f</form><p>Write to us</p></div>"
    pages = [f"{menu if k % 5 else ''}{form}<h2>Story {k}</h2>" for k in range(10)]
    assert main_texts(spark, pages) == [f"Story {k}" for k in range(10)]


@pytest.mark.parametrize("wrapper", ["div class='layout has-sidebar'", "div class=no-sidebar", "div id='sidebar'", "form"])
def test_layouts_around_an_article_keep_its_text(spark, wrapper):
    page = f"<{wrapper}><div class='wide menu'>m</div><article><p>one</p><div class=ad>buy</div></article></{wrapper.split()[0]}>"
    other = "<div class='no-sidebar'><p>one</p></div><div class='sidebar left'>s</div>"
    assert main_texts(spark, [page, other]) == ["one", "one"]


def test_parts_of_names_and_stray_quotes(spark):
    article = ("<article><p class=\"a\"\">one</p><div class='ad-slot'>buy</div><p title=it's>two</p><div class=cookie-banner>ok?</div>"
               "<p data-id='ad'>three</p><section class='comment-list'><article>nice</article></section></article>")
    assert main_texts(spark, [article]) == ["one\ntwo\nthree"]


def test_passages_that_articles_share_are_kept(spark):
    page = "<div><p>Read more</p></div><article><h1>Title {0}</h1><p>shared passage</p></article>"
    assert main_texts(spark, [page.format(k) for k in range(10)]) == [f"Title {k}\nshared passage" for k in range(10)]


@pytest.mark.parametrize("html", ["<a " * 300_000, "<a " * 300_000 + ">", '<a b=">" ' * 100_000, "<div>" * 100_000 + "</x>" * 100_000,
                                  "<b>" * 100_000 + "<hr>" * 100_000, "<script></script " * 60_000,
                                  "<div>" * 50_000 + "<article>x</article>" * 50_000, "<h2>a</h2><p>b</p>" * 50_000])
def test_long_broken_pages_take_seconds(html):
    start = time.monotonic()
    tree = page_text.parse(html)
    shape = page_text.shape_of(tree)
    page_text.blocks(tree)
    page_text.align("0:div 1:p", shape)
    assert time.monotonic() - start < 30
