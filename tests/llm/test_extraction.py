"""Tests for main-text extraction on synthetic sites with known article text."""

from __future__ import annotations

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsvane.llm import joins
from newsvane.llm.dom import parse_page
from newsvane.llm.extraction import extract_main_text, induce_wrappers
from newsvane.llm.wrappers import Slot, apply_wrapper, match_trees
from newsvane.storage.scratch import materialize
from tests.llm import corpora
from tests.support import collect_tuples

PAGES_SCHEMA = "page_id long, url string, html string"


def _generate_non_semantic_page(rng):
    """Return ``(html, article)`` with no semantic markup and more boilerplate than article text."""
    paragraphs = [
        " ".join(corpora.generate_words(rng, 15)) for _ in range(rng.randint(1, 4))
    ]
    links = "".join(
        f"<a href='/{word}'>{word}</a> " for word in corpora.generate_words(rng, 30)
    )
    optional_block = "<table><tr><td>Closed on Sundays</table>" * rng.randint(0, 1)
    html = (
        f"<div>{'Welcome to our site. ' * 40}</div>{optional_block}<div>{links}</div>"
        f"<div><p>{'<p>'.join(paragraphs)}<p>Tell a friend!<div>Printed on paper</div></div>"
        f"<div>Visitor {rng.randrange(10**6)}</div>"
    )
    return html, "\n".join(paragraphs)


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, -1])
def test_learns_template_per_host(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = Random(5)
    rows = [
        (i, f"https://Big.example:8080/{i}", *_generate_non_semantic_page(rng))
        for i in range(80)
    ]
    rows += [rows[0]] * 400
    rows += [
        (i, "http://small.example/", "<p>Tell a friend!", "Tell a friend!")
        for i in (90, 91)
    ]
    rows += [
        (None, None, "<p>No address", "No address"),
        (92, "https://big.example", None, ""),
    ]
    rows += [
        (93, "no url", "", ""),
        (94, "//long.example", "<p>ab" * 30_000, "ab\n" * 30_000),
    ]
    pages_df = corpora.create_df_with_conflicting_columns(
        spark, f"{PAGES_SCHEMA}, text string", [(*row[:3], "old") for row in rows]
    )

    wrappers_df = materialize(induce_wrappers(pages_df, group_size=4))
    ((host, n_pages, wrapper),) = collect_tuples(wrappers_df)
    assert (host, n_pages, Slot.from_json(wrapper).n_pages) == ("big.example", 81, 81)
    result_df = extract_main_text(pages_df, wrappers_df).select(
        "page_id", "host", "text"
    )
    corpora.assert_rows_equal_unordered(
        result_df, [(row[0], "host", row[3].strip()) for row in rows]
    )
    assert apply_wrapper(parse_page(rows[1][2]), None) != rows[1][3]


def _encode_as_letters(number):
    """Encode a number as letters, because node labels ignore digits."""
    return "".join(chr(ord("k") + int(digit)) for digit in str(number))


def _assert_articles(spark, site_pages):
    """Verify extraction for one host's ``(html, article)`` pairs and return the induced wrapper."""
    rows = [(i, f"//site.example/{i}", html) for i, (html, _) in enumerate(site_pages)]
    pages_df = corpora.create_df_with_conflicting_columns(spark, PAGES_SCHEMA, rows)
    wrappers_df = materialize(induce_wrappers(pages_df, group_size=4))
    texts = dict(
        collect_tuples(
            extract_main_text(pages_df, wrappers_df).select("page_id", "text")
        )
    )
    mismatches = [
        texts[i].splitlines()
        for i, (_, article) in enumerate(site_pages)
        if texts[i] != article
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(site_pages)} pages differ; one has {len(mismatches[0])} blocks"
    return Slot.from_json(wrappers_df.first().wrapper)


@pytest.mark.parametrize(
    "layout", ["<article><p>{0}{1}</article>", "<div><p>{0}</div><div>{1}"]
)
def test_removes_long_run_of_boilerplate_blocks(spark, layout):
    rng = Random(7)
    boilerplate = "".join(
        f"<p>Clause {i} of the terms that stand on all our pages" for i in range(60)
    )
    articles = [" ".join(corpora.generate_words(rng, 30)) for _ in range(20)]
    _assert_articles(
        spark, [(layout.format(article, boilerplate), article) for article in articles]
    )


def test_wrapper_retains_template_for_every_layout_of_large_site(spark):
    rng, site_pages = Random(6), []
    for section in range(20):
        boilerplate = "".join(
            f"<div class={_encode_as_letters(i)}>Hint {i} of {section}</div>"
            for i in range(100)
        )
        for _ in range(6):
            article = " ".join(corpora.generate_words(rng, 30))
            unique_id = _encode_as_letters(len(site_pages))
            html = f"<div class={_encode_as_letters(section)}>{boilerplate}<p>{article}<p id={unique_id}>End</div>"
            site_pages.append((html, f"{article}\nEnd"))
    assert len(_assert_articles(spark, site_pages).paths()) == 1 + 20 * 102


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a &amp; b&nbsp;&#x41;&lt;p&gt;\n\t c</p>", "a & b A<p> c"),
        ("<p><b>un</b>closed<br>line<p>next", "unclosed line\nnext"),
        (
            "<title>t</title><script>x='</p>'</script><!-- <p>c --><style>p{}</style>z",
            "z",
        ),
        ("<p title='a>b'>1 < 2</p><p>cut off<a hre", "1 < 2\ncut off"),
        (
            "<nav>menu</nav><article><h1>T</h1><p>b</article><footer>long long long</footer>",
            "T\nb",
        ),
        (
            "<article><header><h1>T</h1></header><p>body<aside>x</aside></article>",
            "T\nbody",
        ),
        ("<p>b</p><div id=comments><article>a very long comment</article></div>", "b"),
        (
            "<p>a <span class='ad'>buy <span>now</span>!</span>b <button>go</button>",
            "a b",
        ),
        (
            "<form><div class='has-sidebar'><h1>T</h1><p>body</div></form><form>f</form>",
            "T\nbody",
        ),
        ("<div><h1>T</h1><p>the story</div><div><p>an opinion</div>", "T\nthe story"),
        ("<main><p>a<ul><li>b<li>c</ul><p>d<p hidden>e</main>", "a\nb\nc\nd"),
        ("<div>a long text beside it</div><main>short</main>", "short"),
        ("<div>words aside</div><div class='post'><p>the story</div>", "the story"),
        ("<div>" * 5000 + "deep &#" + "9" * 5000 + ";", "deep �"),
    ],
    ids=lambda value: value[:30],
)
def test_extracts_text_without_wrapper(html, text):
    assert apply_wrapper(parse_page(html), None) == text


def test_tree_matching_skips_sibling_to_align_larger_subtrees():
    left = parse_page("<div><p>a</div><div><ul><li>b</ul><p>c</div>")
    right = Slot.of_page(parse_page("<div><ul><li>b</ul><p>c</div>"))
    pairs = dict(match_trees(left, right))
    assert len(pairs) == 5 and pairs[left.children[1]] is right.children[0]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > / = ' & p div li td a svg h1 nav <p> </div> <!-- x".split()
        )
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(parts):
    page = parse_page("".join(parts))
    text = apply_wrapper(page, Slot.from_json(Slot.of_page(page).to_json()))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_empty_input(spark):
    assert (
        collect_tuples(
            extract_main_text(
                corpora.create_df_with_conflicting_columns(spark, PAGES_SCHEMA, [])
            )
        )
        == []
    )
