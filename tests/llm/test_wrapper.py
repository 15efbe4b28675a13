"""Layouts of made-up sites: what belongs to an article and what doesn't."""

import pytest

from clickbeam.llm.wrapper import extract_articles

RECIPE = "<h2>Ingredients</h2><ul><li>{0} eggs</li></ul><h2>Method</h2><p>Beat {0} times.</p>"
RECIPE_TEXT = "Ingredients\n{0} eggs\nMethod\nBeat {0} times."
MENU, COMMENTS = '<div class="menu">Menu {0}</div>', '<div class="comments"><article class="comment-body">I like {0} and say so at length.</article></div>'
LEAD = "This is number {0} of the dishes that a cook should know before all the others here"


@pytest.mark.parametrize("page, text", [
    ("<article>" + RECIPE + '</article><p class="by">By cook {0}</p><p><a href="/">Next: Dish {0}</a></p>', RECIPE_TEXT),
    ("<h1>Dish {0}</h1><p>" + LEAD + "</p><article>" + RECIPE + "</article>", "Dish {0}\n" + LEAD + "\n" + RECIPE_TEXT),
    (MENU + '<div class="site-content has-sidebar"><article>' + RECIPE + '</article><div class="sidebar">Ad {0}</div></div>' + COMMENTS, RECIPE_TEXT),
    (MENU + '<div class="site-content has-sidebar"><p>' + LEAD + "</p><p>Beat {0} times.</p></div>" + COMMENTS, LEAD + "\nBeat {0} times."),
    ('<form id="aspnet"><main>' + RECIPE + "</main><form><p>Search {0}</p></form></form>", RECIPE_TEXT),
    ("<form><p>" + LEAD + "</p>" + MENU + "</form>", LEAD),
    ("<div>" * 150 + "<article>" + RECIPE + "</article><script>var x={0};</script>" + MENU + "</div>" * 150, RECIPE_TEXT),
    ("<article>" + "<div><b>" * 3000 + "Deep {0}<script>var x={0};</script><nav>Menu</nav>" + "</b></div>" * 3000 + "</article>", "Deep {0}"),
])
def test_layouts(spark, page, text):
    fill = lambda pattern, i: pattern.replace("{0}", str(i))
    rows = [(i, f"https://a.example/{i}", f"<html><body><p>Same everywhere</p>{fill(page, i)}</body></html>", "x", None) for i in range(20)]
    # Other columns, also ones named like results, don't matter.
    found = extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string, text string, slots string")).collect()
    assert {r.page_id: r.text for r in found} == {i: fill(text, i) for i in range(20)}
