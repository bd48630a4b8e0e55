"""Main text of hand-written pages, and shards of tables with awkward column names."""

import pytest
from pyspark.sql import functions as F

from stakelake.llm import html_text, sharding

OPENS = "The old town hall opens again on Monday. Work took three years, and the cost was shared."
TICKETS = "Visitors can see the new rooms from ten o'clock. Tickets are sold at the door."
HEAD, A, B = "<h1>Town hall</h1>", f"<p>{OPENS}</p>", f"<p>{TICKETS}</p>"

PAGES = {
    "form in an article": (
        f'<article>{HEAD}{A}<form action="/s"><p>Subscribe to our letter. We never share your address.</p>'
        f'<input name="e"><button>Go</button></form>{B}</article>',
        ["Town hall", OPENS, TICKETS],
    ),
    "comments in an article": (
        f'<article>{HEAD}{A}{B}<section class="comments"><h2>Comments</h2><p>Nice to hear. I will come by, for sure.</p>'
        "<div><p>Too expensive, if you ask me.</p></div></section></article>",
        ["Town hall", OPENS, TICKETS],
    ),
    "list with a linked item": (
        f'<article>{HEAD}{A}<ul><li>the council room</li><li><a href="/t">the tower</a></li></ul>{B}</article>',
        ["Town hall", OPENS, "the council room", "the tower", TICKETS],
    ),
    "short article that ends in a list": (
        f'<nav><a href="/">Home</a></nav><article>{HEAD}<p>Closed.</p><ol><li><a href="/x">One</a></li><li>Two</li></ol></article>',
        ["Town hall", "Closed.", "One", "Two"],
    ),
    "text in the body itself": (f"{HEAD}{A}", ["Town hall", OPENS]),
    "menu and footer around such text": (
        f'<nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav>{HEAD}{A}{B}<footer>&copy; Town</footer>',
        ["Town hall", OPENS, TICKETS],
    ),
    "names that only begin like known ones": (
        '<div class="site-header"><a href="/">Town news</a></div><div class="menu-wrapper"><a href="/a">A</a> <a href="/b">B</a></div>'
        f'<div class="article-text">{HEAD}{A}{B}</div><div id="user-comments"><p>I like it. Very much.</p></div>',
        ["Town hall", OPENS, TICKETS],
    ),
}


@pytest.fixture(scope="module")
def model():
    return html_text.ContentModel(html_text.labelled_pages())


@pytest.mark.parametrize("case", PAGES)
def test_main_text_of_hand_written_pages(model, case):
    body, blocks = PAGES[case]
    assert model.main_text(f"<html><body>{body}</body></html>") == "\n\n".join(blocks)


def test_shards_keep_columns_of_any_name(spark):
    names = ["_key", "key", "part", "rank", "row", "n", "start", "stretch", "ends", "a.b"]
    rows = spark.range(200, numPartitions=7).select("id", *[(F.col("id") * k).alias(name) for k, name in enumerate(names)])
    found = sharding.shuffle_into_shards(rows, 3)
    assert found.columns == ["id", *names, "shard", "slot"]
    assert sorted(tuple(r)[:-2] for r in found.collect()) == [(i, *(i * k for k in range(len(names)))) for i in range(200)]


def test_second_draw_is_independent_of_the_first(spark):
    """The order within a shard must not follow the draw that chose the shard, in any partition."""
    draw = lambda seed: [r[0] for r in spark.range(4000, numPartitions=40).select(F.rand(seed)).collect()]
    assert not set(draw(0)) & set(draw(sharding.OTHER_SEEDS))
