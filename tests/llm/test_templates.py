"""Test main-text extraction on synthetic HTML pages with known article text."""

import html
import random
import re
from collections import Counter

from slidetally.llm import queries
from slidetally.llm.corpus import read
from slidetally.llm.templates import extract_main_text
from tests.llm import corpora
from tests.llm.corpora import create_df, random_words
from tests.support import row_multiset, rows

PAGES_SCHEMA = "url string, html string, expected string"

# Page layouts keyed by host. Only the first uses semantic HTML.
LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav><a href="/">Home</a></nav><main><article>
        <header><h1>{title}</h1></header>{body}<div class="share-bar">{short}</div></article>
        <section id="comments">{comments}</section></main><aside>{short}</aside><footer>End""",
    "opaque": """<div class="a"><a href="/">Home</a></div><div class="b">{notice}</div>
        <div class="c"><div class="d"><h1>{title}</h1>{body}<p>Tell a friend.</p>
        <div class="e">Read on below</div></div><div class="f">{short}</div>
        <div class="g">{comments}</div></div>""",
    "apart": """<form><div class="sidebar-left"><h1>{title}</h1><div class="t">{body}</div>
        <div class="u">{notice}</div><div class="v">{short}</div></div></form>""",
    "table": """<table><tr><td>{notice}<tr><td><a href="/">Home</a><br>{short}
        <td><h1>{title}</h1>{body}</table>""",
}


def make_synthetic_page(
    rng: random.Random, host: str, n_paragraphs: int
) -> tuple[str, str, str]:
    def random_text(n_words: int) -> str:
        return " ".join(random_words(rng, n_words))

    blocks = [
        random_text(4),
        *(random_text(50 if n_paragraphs > 1 else 3) for _ in range(n_paragraphs)),
    ]
    comment_template = '<div class="k"><div class="m">{}</div><p>{}</p></div>'
    page = LAYOUTS[host].format(
        title=blocks[0],
        body="".join(f"<p>{block}</p>" for block in blocks[1:]),
        short=random_text(12),
        notice="We value your privacy a great deal. " * 60,
        comments="".join(
            comment_template.format(random_text(2), random_text(60))
            for _ in range(rng.randrange(8))
        ),
    )
    return (
        f"https://{host}.test/{rng.random()}",
        f"<html><body>{page}",
        "\n".join(blocks),
    )


def assert_extracted(spark, pages: list[tuple]) -> None:
    extracted_df = extract_main_text(
        corpora.with_conflicting_columns(create_df(spark, pages, PAGES_SCHEMA), "text")
    )
    expected = Counter((url, text, len(text)) for url, _, text in pages)
    assert row_multiset(extracted_df.select("url", "text", "n_chars")) == expected
    corpora.assert_conflicting_columns_preserved(extracted_df)


def test_extracts_article_from_every_layout(spark):
    rng = random.Random(1)
    assert_extracted(
        spark,
        [
            make_synthetic_page(rng, host, 1 + n % 6)
            for host in LAYOUTS
            for n in range(18)
        ],
    )


def test_learns_templates_for_rare_layouts_on_large_host(spark):
    rng = random.Random(2)
    layouts = ["semantic"] * 1000 + ["apart"] * 18 + ["opaque"] * 18 + ["table"] * 18
    pages = [
        make_synthetic_page(rng, layout, 1 + n % 6) for n, layout in enumerate(layouts)
    ]
    assert_extracted(
        spark, [(f"a://large/{n}", *page[1:]) for n, page in enumerate(pages)]
    )


def test_removes_rare_layout_boilerplate_at_common_layout_content_path(spark):
    common_pages = [(f"<p>Own {n}</p>", f"Own {n}") for n in range(600)]
    boilerplate = "<p>A fixed line that is much longer than the story.</p>"
    rare_pages = [
        (f"{boilerplate}<div class=t><p>Story {n}</p></div>", f"Story {n}")
        for n in range(10)
    ]
    assert_extracted(
        spark, [("a://large/", *page) for page in common_pages + rare_pages]
    )


def test_duplicate_articles_and_common_lines_are_not_treated_as_boilerplate(spark):
    def make_page(host: str, *blocks: str) -> tuple:
        text = "\n".join(re.sub("<.*?>", "", block) for block in blocks)
        return f"a://{host}/", f"<article>{''.join(blocks)}</article>", text

    duplicate_blocks = ["<h1>Copied</h1>", "<h2>Only here</h2>", "<p>Same text</p>"]
    pages = [
        make_page("mixed", f"<h1>T{n}</h1>", f"<p>Own {n}</p>", f"<p>Line {n % 2}</p>")
        for n in range(20)
    ]
    assert_extracted(
        spark,
        pages
        + [make_page("mixed", *duplicate_blocks)] * 10
        + [make_page("copies", *duplicate_blocks)] * 10,
    )


def test_handles_edge_case_pages(spark):
    cases = {
        None: "",
        "": "",
        "plain  text": "plain text",
        "<p>a &amp;lt; &#x1F600;&eacute;\n\t<b>b</b>c<p>1 < 2<br>d": "a &lt; 😀é bc\n1 < 2\nd",
        "<TITLE>t</TITLE><script>'</p>'</script><p title='a>b'>x<!-- <p>y -->z<style>cut": "xz",
        "<article><p>a <a href=/>link</a><button>Buy</button> b<p hidden>c": "a link b",
        "<article><ul><li>d<li><a href=/>e</a>": "d\ne",
        "<nav>only a menu</nav></div></p><form>Name <input></form>": "",
        "<div id=site-header>Logo</div><div class='post tag-cookies has-ads'><p>Bake": "Bake",
        "<div class=a>tie</div><div class=b>tie</div>": "tie\ntie",
        "<div>" * 5000 + "deep": "deep",
        "<p>long</p>" * 20_000 + "<p>end": "long\n" * 20_000 + "end",
    }
    urls = [None, "", "no host"]
    assert_extracted(
        spark, [(url, page, text) for page, text in cases.items() for url in urls]
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(extract_main_text(create_df(spark, [], PAGES_SCHEMA))) == []


def test_query_returns_article_text_blocks(spark, medium):
    def extract_article_text(page: str) -> str:
        article_html = re.sub(
            "</?b>", "", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article_html)
        )
        return "\n".join(filter(None, blocks))

    expected = {
        page_id: extract_article_text(page)
        for page_id, _, page in rows(read(spark, medium, "pages"))
    }
    assert (
        dict(rows(queries.html_extraction(spark, medium)["page_id", "text"]))
        == expected
    )
