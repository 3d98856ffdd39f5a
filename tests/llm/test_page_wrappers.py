"""Main texts of small made-up pages from several templates."""

import random

import pytest

from ledgerflow.llm.page_wrappers import as_wrapper, align, extract_text, read_page


def sentences(rng, n):
    return [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.randint(8, 30))) + "." for _ in range(n)]


def named_article(title, body, i):
    """A page that names its article and has parts of all kinds around and in it."""
    blocks = "".join(f"<p class=x{j % 2}>{b}</p>" if j % 3 else f"<p>{b}" for j, b in enumerate(body))
    return (
        f"<!DOCTYPE html><HTML><head><title>{title}</title><style>p{{}}</style></head><body><header>The Site</header>"
        f"<nav><ul><li><a href='/{i}'>Home {i}</a></ul></nav><div class='cookie-notice'>We use cookies.</div>"
        f"<article id=post-{i}><script>var a = '</p>' + {i};</script><h1>{title}</h1>{blocks}<div class=share>Tell {i} friends</div>"
        f"<section id='comments'><p>Reader {i}: nice.</p></section></article><aside><p>Other {i}</p></aside>"
        f"<form><label>Search</label></form><footer>&copy; {i}</footer></body></html>"
    )


def unnamed_article(title, body, i):
    """A page of plain boxes; one of them repeats the same line on every page."""
    blocks = "<br>".join(body)
    links = "".join(f"<a href=/{j}>Link number {j} with quite some text</a>" for j in range(20))
    return (
        f"<body><div class=top>{links}</div><div class=page><div class=story><h2>{title}</h2><div class=text>{blocks}</div>"
        f"<div class=signature>All stories are free.</div></div></div><div class=footer>{i} visitors</div>"
    )


@pytest.mark.parametrize("template", [named_article, unnamed_article])
def test_articles_of_a_host(spark, template):
    rng, rows, wanted = random.Random(5), [], {}
    for i in range(12):
        title, body = f"Title {i}", sentences(rng, 1 + i % 5)
        body[0] = "<b>Tom &amp; <i>Je</i>rry</b> &lt;3\n " + body[0]
        rows.append((i, f"https://Host.example.com/{i}", template(title, body, i), "x"))
        wanted[i] = " ".join([title, "Tom & Jerry <3", body[0].split("\n ")[1], *body[1:]])
    rows.append((*rows[0][:3], "again"))
    table = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = extract_text(table).collect()
    assert len(got) == 13
    for r in got:
        assert (r["text"], r["n_chars"]) == (wanted[r["page_id"]], len(wanted[r["page_id"]]))


def test_odd_pages(spark):
    pages = {
        1: (None, ""), 2: ("", ""), 3: ("no tags at all", "no tags at all"), 4: ("<article>a < b <b", "a < b"),
        5: ("<p>x</p></div></p><article><p>" + "<i>" * 3000 + "deep" + "</i>" * 10, "deep"), 6: ("<article><script>never closed", ""),
        7: ("<article>" + "<p>long</p>" * 20_000, " ".join(["long"] * 20_000)),
    }
    rows = [(i, None if i % 2 else f"ftp://h{i}", html) for i, (html, _) in pages.items()]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in extract_text(table).collect()} == {i: text for i, (_, text) in pages.items()}
    assert extract_text(table.limit(0)).count() == 0


def test_mismatches_become_optional_and_repeated_groups():
    """Pages with a list, with a note, and with neither align to one stream; its size doesn't grow with the list."""
    wrapper = as_wrapper(read_page("<div><h1>a</h1><p>b</div>"))
    for html in ("<div><h1>c</h1><p>b<ul><li>1<li>2<li>3</ul></div>", "<div><h1>d</h1><em>n</em><p>b<hr><p>b</div>"):
        align(wrapper, as_wrapper(read_page(html)))
    (box,) = wrapper.items
    assert [(e.kind, e.optional, e.repeated) for e in box.items] == [
        ("h1", False, False), ("em", True, False), ("p", False, True), ("hr", True, True), ("ul", True, False),
    ]
    assert box.items[0].text is None and box.items[2].text
    assert [(e.kind, e.repeated) for e in box.items[-1].items] == [("li", True)]
