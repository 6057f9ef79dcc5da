"""Test main text extraction on synthetic HTML pages with known article content."""

import html
import math
import re
import time

import pytest

from tests.helpers import assert_rows_equal, frame
from tests.llm.samples import generate_text, read_table_rows
from tunnelair.llm import queries
from tunnelair.llm.html_text import composite_density, extract_main_text, with_main_text

FIRST, SECOND, THIRD, OTHER = (generate_text(seed, 70) for seed in range(4))
BODY = f"<h1>Headline</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
ARTICLE = f"Headline\n\n{FIRST}\n\nShort.\n\n{SECOND}"
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)

LAYOUTS = {
    "semantic tags": (
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}</article>"
        f"<aside><p>{OTHER}</p></aside></main><form>Sign up<button>Go</button></form>"
        "<footer>Imprint</footer>"
    ),
    "nameless parts": f"<div>{LINKS}</div><div><div>{BODY}</div></div><div>Imprint{LINKS}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td><a href=/>Top</a> 2024</table>",
    "longer comments": (
        f"<article>{BODY}<section id='readerComments'>{f'<article><p>{OTHER}</article>' * 9}"
        "</section></article>"
    ),
    "notice and advert": (
        f"<div class='cookie-notice'><p>{OTHER}</div><div class=post>{BODY}"
        f"<div class='ad ad_top'>{OTHER}</div>"
        "<div><a href=a>Mail</a> <a href=b>Print</a></div></div>"
    ),
    "page in a form": f"<form><div class='has-sidebar'>{LINKS}<div>{BODY}</div></div></form>",
    "headline in a header": (
        "<article>"
        + BODY.replace("<h1>", "<header><h1>").replace("</h1>", "</h1></header>")
    ),
    "headline in a named header": (
        BODY.replace("<h1>", "<div><div class=entry-header><h1>").replace(
            "</h1>", "</h1></div>"
        )
    ),
    "unseen text": (
        f"<head><title>T</title><style>p{{}}</style></head>"
        f"<article><script>a='</p>{OTHER}'</script>"
        f"{BODY}<!-- {OTHER} --><p hidden>x</p><span style='display: none'>x</span></article>"
    ),
    "no container": BODY,
    "classes that tell topic and state": (
        f"<div class='post tag-social category-ads comments-open'>{BODY}</div>"
        f"<div id=comments>{f'<p>{OTHER}' * 5}</div>"
    ),
    "numbered and joined names": (
        f"<div>{BODY}</div><div id=sidebar2><p>{OTHER}<p>{OTHER}</div>"
        f"<ol class=commentlist><li>{OTHER}</ol><ins class=adsbygoogle>{OTHER}</ins>"
    ),
    "form without a top headline": f"<form>{LINKS}<div>{BODY.replace('h1>', 'h2>')}</div></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert (
        extract_main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>")
        == ARTICLE
    )


def test_density_threshold_keeps_second_dense_block_and_drops_sparse_block():
    blocks = [
        LINKS,
        BODY,
        LINKS,
        f"<p>{THIRD}</p><p>{OTHER}</p>",
        "<p>Tiny</p><p>print</p>",
    ]
    page = "".join(f"<div>{block}</div>" for block in blocks)
    assert extract_main_text(page) == f"{ARTICLE}\n\n{THIRD}\n\n{OTHER}"


def test_keeps_headline_lead_and_short_sections_next_to_dense_block():
    dense_html = f"<p>{FIRST}<p>{SECOND}<p>{THIRD}"
    text = f"{FIRST}\n\n{SECOND}\n\n{THIRD}"
    page_with_lead = f"{LINKS}<main><h1>Headline</h1><p>Lead.<div>{dense_html}</div><p>Imprint</main>"
    assert extract_main_text(page_with_lead) == f"Headline\n\nLead.\n\n{text}"
    page_with_sections = (
        f"{LINKS}<div><section>{dense_html}</section><section><p>End.</section></div>"
    )
    assert extract_main_text(page_with_sections) == f"{text}\n\nEnd."
    assert (
        extract_main_text(
            f"<div><h1>Site</h1><div>{LINKS}</div><div>{dense_html}</div></div>"
        )
        == text
    )


def test_ignores_form_when_short_or_page_has_article():
    assert (
        extract_main_text("<form><h2>Sign in</h2><p>Forgot your password?</form>") == ""
    )
    assert extract_main_text(f"<article></article><form><p>{OTHER}</form>") == ""
    assert extract_main_text(f"<div>Brief.</div><form><p>{OTHER}</form>") == "Brief."


def test_density_matches_formula_and_decreases_with_links():
    base = math.log(200 / 150 * 50 + 0.1 * 200 + math.e)
    assert composite_density(200, 4, 50, 2, 0.1) == pytest.approx(
        50 * math.log(4 * 2, base)
    )
    assert composite_density(200, 4, 0, 0, 0.1) > composite_density(200, 4, 50, 2, 0.1)
    assert (
        composite_density(200, 4, 200, 4, 0.1)
        == composite_density(0, 4, 0, 0, 0.1)
        == 0
    )


def test_handles_html_entities_whitespace_and_unclosed_tags():
    page = (
        "<article><P>Fish &amp;\n\t chips&nbsp;&#8364;5 &lt;b&gt; <b>un<i>bro</b>ken<br>next"
        "<p>see <a href=x>this</a>.<ul><li>one<li>two</ul>tail</div>end"
    )
    blocks = [
        "Fish & chips €5 <b> unbroken next",
        "see this.",
        "one",
        "two",
        "tail",
        "end",
    ]
    assert extract_main_text(page) == "\n\n".join(blocks)


def test_content_ids_and_classes_are_not_treated_as_boilerplate():
    page = "<article><h2 id=related-work>Related work</h2><pre>x <span class=comment># why</span>"
    assert extract_main_text(page) == "Related work\n\nx # why"


def test_extracts_all_articles_with_equal_density():
    page = "".join(
        f"<article>{f'<p>{text}' * 8}</article>" for text in (FIRST, FIRST[::-1])
    )
    assert extract_main_text(page) == "\n\n".join([FIRST] * 8 + [FIRST[::-1]] * 8)


@pytest.mark.parametrize(
    "rest", [f"<div><p>{THIRD}</div>", f"<p>{THIRD}</p>", THIRD], ids=len
)
def test_keeps_dense_text_and_drops_sparse_text_outside_article(rest):
    page = f"<article>{BODY}</article>{rest}<div><p>Tiny<p>print</div>"
    assert extract_main_text(page) == f"{ARTICLE}\n\n{THIRD}"


def test_keeps_short_blocks_in_additional_articles():
    page = f"{LINKS}<article>{BODY}</article><article><h2>More</h2><div>{THIRD}</div></article>"
    assert extract_main_text(page) == f"{ARTICLE}\n\nMore\n\n{THIRD}"
    page = f"<div>We use cookies.</div><article><p>{FIRST}</article><article><p>Update.</article>"
    assert extract_main_text(page) == f"{FIRST}\n\nUpdate."


def test_drops_unlabelled_cookie_notice_next_to_short_article():
    assert (
        extract_main_text(f"<div>We use cookies.</div><article><p>{FIRST}</article>")
        == FIRST
    )


def test_handles_edge_cases_deep_nesting_long_pages_and_clashing_columns(spark):
    long_text = "\n\n".join([FIRST] * 5000)
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav>", ""),
        ("plain  text", "plain text"),
        ("plain  text", "plain text"),
        ("\ufeff<![odd]><p>a < b</p><script>never closed", "a < b"),
        ("<div>" * 20_000 + FIRST + "</span>" * 20_000, FIRST),
        ("<article><p>" + long_text.replace("\n\n", "<p>"), long_text),
    ]
    pages = frame(spark, [(page, 7) for page, _ in cases], "html string, text int")
    assert_rows_equal(with_main_text(pages), cases)
    assert with_main_text(pages.limit(0)).isEmpty()


@pytest.mark.parametrize(
    "junk", ["<a ", "<!--", "</", '<a b="', "<![", "<?", "<li><b>", "<style>"]
)
def test_extracts_article_from_unterminated_markup_within_time_limit(junk):
    start_time = time.process_time()
    assert (
        extract_main_text(f"<p title='a>b'>x &#{'9' * 5000};</p>" + junk * 50_000)
        == "x \ufffd"
    )
    assert time.process_time() - start_time < 10


def test_query_returns_full_article_text(spark, medium_tables):
    def extract_article(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = read_table_rows(medium_tables, "pages")
    expected = [
        (p["page_id"], p["url"], text := extract_article(p["html"]), len(text))
        for p in pages
    ]
    assert_rows_equal(queries.page_articles(spark, medium_tables), expected)
