import random
from collections import defaultdict

import numpy as np

from archivepulse.llm.html_text import main_text, page_blocks, stretch_ranks

PAGES = "page_id long, url string, html string, text string"


def texts(spark, rows):
    found = main_text(spark.createDataFrame([(*r, "old") for r in rows], PAGES)).collect()
    assert len(found) == len(rows)
    return {r.page_id: r.text for r in found}


def test_article_without_its_frame(spark):
    page = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body class="menu">
    <nav><ul><li><a href="/">Menu</a></li></ul></nav><!-- <p>no</p> --><div class="ad">Buy <div>now</div> this</div>
    <article class="post"><header>By me</header><h1>Title &amp;amp; more</h1><p><b>First  line.<br>Next&nbsp;one
    &eacute; &lt;p&gt;</b><p>Unclosed <i>in</i>line<div class="side sidebar"><p>No</div><p>Last<form>No<input></form>
    <p class="notice">No<p>Yes<div id="comments"><p>No</p></div></article><footer>No</footer></body></html>"""
    want = "Title &amp; more\nFirst line. Next\xa0one é <p>\nUnclosed inline\nLast\nYes"
    rows = [(1, "http://a.example/1", page), (2, "http://a.example/2", page), (3, None, None), (4, "http://a.example/4", ""), (None, None, "<article>x")]
    assert texts(spark, rows) == {1: want, 2: want, 3: "", 4: "", None: "x"}


def test_host_decides_where_no_article_is_marked(spark):
    menu = "<div>home news sport weather music film food travel more</div>"
    rows = [(k, "http://b.example/x", f"{menu}<p>{k} own text on page {k} with some more words {k}</p><footer>No</footer>") for k in range(1, 5)]
    rows += [(9, "http://c.example/", menu + "<p>other host</p>"), (10, "http://b.example/", "<p>short"), (11, "http://d.example", "<p>" + "long " * 50_000)]
    rows.append(rows[0])
    got = texts(spark, rows)
    assert all(got[k] == f"{k} own text on page {k} with some more words {k}" for k in range(1, 5))
    assert got[9] == "home news sport weather music film food travel more\nother host"
    assert got[10] == "short"
    assert got[11] == ("long " * 50_000).strip()


def test_odd_markup_and_empty_table(spark):
    rows = [(1, "u", "<article><p class='x>broken<p>text</article>"), (2, "u", "<article>" + "<" * 5000 + "a"), (3, "u", "a < b & c"), (4, "u", "<article><script>never closed")]
    got = texts(spark, rows)
    assert got[3] == "a < b & c" and got[4] == ""
    assert main_text(spark.createDataFrame([], PAGES)).count() == 0


def test_elements_inside_a_frame_element_end_nothing_outside():
    pages = {
        "<main>A<aside><article>card</article></aside>B</main>C": ["A", "B"],
        "<article>A<section class=comments><article>one</article><article>two</article></section>B</article>C": ["A", "B"],
        "<article>A<li class=ad><div>buy</div>now</li>B</article>": ["A", "B"],
        "<article>A <span class=ad>buy <span>now</span> this</span> B</article>": ["A", "B"],
        "<article>A<aside>never closed</article><article>B</article>": ["A", "B"],
    }
    assert {page: page_blocks(page)[0] for page in pages} == pages


def test_copies_of_a_page_keep_their_text(spark):
    menu = "<div>home news sport weather music film food travel more</div>"
    story = "<p>one long story that is told on two pages of this host</p>"
    rows = [(k, "http://e.example/x", f"{menu}{story}") for k in (1, 2)]
    rows += [(3, "http://e.example/x", f"{menu}{story}<p>seen at noon</p>")]
    rows += [(k, "http://e.example/x", f"{menu}<p>{k} text {k} of {k} its {k} own {k}</p>") for k in (4, 5)]
    got = texts(spark, rows)
    assert got[1] == got[2] == "one long story that is told on two pages of this host"
    assert got[3] == got[1] + "\nseen at noon"
    assert got[4] == "4 text 4 of 4 its 4 own 4"


def test_host_decides_on_open_elements_of_an_article(spark):
    links = "<ul class=related><li>more news from here: sport weather music film food</ul>"
    story = "<article><p>{0} first {0} part {0} of {0} it</p>{1}<p class=related>the {0} council and related {0} matters of {0}</p>last</article>"
    rows = [(k, "http://f.example/x", story.format(k, links)) for k in (1, 2, 3)]
    got = texts(spark, [*rows, (9, "http://g.example/x", "<article>A<figure class=social-housing>flats</figure>B</article>")])
    for k in (1, 2, 3):
        assert got[k] == f"{k} first {k} part {k} of {k} it\nthe {k} council and related {k} matters of {k}\nlast"
    assert got[9] == "A\nflats\nB"


def test_ranks_sort_suffixes_by_their_first_tokens():
    draw = np.random.default_rng(2)
    for n, stretch in ((1, 8), (5, 8), (300, 1), (300, 5), (300, 8)):
        tokens = draw.integers(0, 3, n)
        starts = [tokens[k : k + stretch].tolist() for k in range(n)]
        places = {tuple(s): k for k, s in enumerate(sorted({tuple(s) for s in starts}))}
        assert stretch_ranks(tokens, stretch).tolist() == [places[tuple(s)] for s in starts]


def test_equals_search_for_repeated_stretches(spark):
    """Pages without mark-up for an article, each with text of its own between shared lines."""
    draw = random.Random(5)
    lines = [" ".join(draw.choices("abcdefgh", k=12)) for _ in range(6)]
    pages = {}
    for k in range(40):
        own = [" ".join(f"{k}w{draw.randrange(99)}" for _ in range(9)) for _ in range(3)]
        pages[k] = [x for pair in zip(own, draw.sample(lines, 3), strict=True) for x in pair]
    stands = defaultdict(set)
    streams = {k: " ".join(blocks).split() for k, blocks in pages.items()}
    for k, tokens in streams.items():
        for at in range(len(tokens) - 7):
            stands[k % 2, tuple(tokens[at : at + 8])].add(k)
    want = {}
    for k, tokens in streams.items():
        gone = {at + i for at in range(len(tokens) - 7) if len(stands[k % 2, tuple(tokens[at : at + 8])]) > 1 for i in range(8)}
        kept, at = [], 0
        for block in pages[k]:
            kept.append(" ".join(w for i, w in enumerate(block.split(), at) if i not in gone))
            at += len(block.split())
        want[k] = "\n".join(x for x in kept if x)
    rows = [(k, f"http://h{k % 2}.example/{k}", "".join(f"<p>{x}</p>" for x in blocks)) for k, blocks in pages.items()]
    assert texts(spark, rows) == want
