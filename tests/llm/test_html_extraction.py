"""Test HTML parsing, gradient boosting, tree decoding and end-to-end extraction. All pages are synthetic."""

import html
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from redloom.llm import queries
from redloom.llm.boosting import BoostedTrees
from redloom.llm.dom import FEATURE_BITS, Forest
from redloom.llm.dom_features import compute_node_features
from redloom.llm.html_extraction import MainTextExtractor, decode_tree
from redloom.llm.page_layouts import generate_labelled_page
from tests.brute_force import read_rows
from tests.llm.corpora import (
    assert_input_columns_preserved,
    to_multiset,
    pages,
    prose,
    add_conflicting_columns,
)
from tests.llm.written_pages import LAYOUTS, generate_page

FIRST = prose(1, 70)
SECOND = prose(2, 45)
CHATTER = prose(3, 90)
MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a><li><a href='/about'>About us</a></ul>"

PAGES = {
    "tags": f"""<!DOCTYPE html><html><head><title>Site</title><script>if (a < b) s = "</p>";</script></head>
        <body><header><h1>The Daily Example</h1><p>All the news</p><nav>{MENU_HTML}</nav></header>
        <div id="cookie-banner">We use cookies to make this site better. <button>Accept</button></div>
        <main><article><h1>Title</h1><p>{FIRST}</p><div class="ad-slot">Buy more things today</div>
        <aside><h3>Read also</h3><p>{prose(4, 20)}</p></aside><p>{SECOND}</p></article>
        <section id="comments"><h2>Comments</h2><article><p>{CHATTER}</p></article><article><p>{CHATTER}</p></article>
        <form><label>Your name</label><textarea>Write here</textarea></form></section></main>
        <footer><p>&copy; Example</p></footer></body></html>""",
    "names": f"""<body class="single has-sidebar"><div id="masthead"><a href="/">Blog</a></div><div class="navBar">
        {MENU_HTML}</div><div class="content-sidebar-wrap"><div class="entry-content"><h1>Title</h1><p>{FIRST}<p>{SECOND}
        <div class="share-buttons"><a href="#">Share</a></div></div><div class="sidebar"><p>{CHATTER}</p></div></div>
        <ol class="comment-list"><li><div class="comment-body"><p>{CHATTER}</p></div></ol><div id="footer">Bye</div>""",
    "nothing": f"""<body><div>{MENU_HTML}</div><div><div><h1>Title</h1>{FIRST}<br><br>{SECOND}</div><div>{MENU_HTML}</div></div>
        <div>All rights reserved</div>""",
    "table": f"""<table><tr><td>{MENU_HTML}</td><td><h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p></td></tr>
        <tr><td colspan=2><a href="/imprint">Imprint</a></td></tr></table>""",
    "within a form": f"""<body><form id="page"><nav>{MENU_HTML}</nav><article><h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p>
        </article><footer>Bye</footer></form>""",
}


@pytest.fixture(scope="module")
def extractor(spark):
    return MainTextExtractor.standard(spark)


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<p>a<b>b<p>c</b> d<DIV>e</div>f</p>g", ["ab", "c d", "e", "f", "g"]),
        ("<p> a \n\t b&nbsp;c<br>d<br> <br/>e<hr>f", ["a b c d", "e", "f"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#xE9; &copy &am 1 < 2 &#" + "9" * 5000,
            ["<p> &amp; éé © &am 1 < 2 �"],
        ),
        (
            "a<!-- <p> --><script>'</p>'</SCRIPT >b<style>p{}</style><img alt='>'>c<!-- open",
            ["abc"],
        ),
        (
            "a<span hidden>x</span>b<span style='display: none'>never closed<p>c",
            ["ab", "c"],
        ),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table><my-box>f</my-box><a href='cut",
            list("abcdef"),
        ),
        (
            "a<b hidden><b>x</b><i>y</i></b>b <span class=ad> c<span>d</span></span>e<img class=ad>f",
            ["ab cdef"],
        ),
    ],
    ids=[
        "unclosed",
        "white space",
        "references",
        "skipped",
        "hidden",
        "implied ends",
        "marked inline",
    ],
)
def test_parses_text_blocks_from_malformed_html(page, blocks):
    assert Forest.parse([page]).page_texts(np.True_) == ["\n".join(blocks)]


def test_boosted_trees_learn_feature_interaction():
    inputs = np.random.default_rng(0).uniform(-1, 1, (6000, 4)).astype(np.float32)
    labels = (inputs[:, 0] * inputs[:, 1] > 0.1).astype(float)
    trees = BoostedTrees.fit(inputs[:5000], labels[:5000])
    assert np.mean((trees.logits(inputs[5000:]) > 0) == labels[5000:]) > 0.96


def test_decode_tree_finds_highest_scoring_consistent_labelling():
    forest = Forest.parse(["<div><p>a<p>b</div>c<div></div>", "<p>d"])
    num_nodes = len(forest.parents)
    children = (forest.parents == np.arange(num_nodes)[:, None]) & (forest.depths > 0)
    candidates = np.array(list(product([False, True], repeat=num_nodes)))
    candidates = candidates[
        ((candidates @ children.T == candidates) | forest.has("text")).all(axis=1)
    ]
    for logits in np.random.default_rng(0).normal(size=(300, num_nodes)):
        assert (
            decode_tree(forest, logits).tolist()
            == candidates[(candidates @ logits).argmax()].tolist()
        )


@pytest.mark.parametrize("marked_by", PAGES)
def test_extracts_article_across_markup_styles(extractor, marked_by):
    assert extractor.main_texts(pa.array([PAGES[marked_by]])).to_pylist() == [
        f"Title\n{FIRST}\n{SECOND}"
    ]


def compute_extraction_accuracy(extractor, layout):
    html_pages, expected = zip(
        *(generate_page(layout, seed) for seed in range(100, 120))
    )
    return np.mean(
        np.array(extractor.main_texts(pa.array(html_pages)).to_pylist()) == expected
    )


def test_exact_match_accuracy_on_handwritten_layouts_after_save_and_load(
    spark, extractor, tmp_path
):
    extractor.save(str(tmp_path / "model"))
    loaded = MainTextExtractor.load(spark, str(tmp_path / "model"))
    accuracies = [
        compute_extraction_accuracy(loaded, layout) for layout in LAYOUTS.values()
    ]
    assert np.mean(accuracies) > 0.97 and accuracies == [
        compute_extraction_accuracy(extractor, layout) for layout in LAYOUTS.values()
    ]


@pytest.mark.xfail(
    reason="Such a thread has the very shape of an article's own list of questions and answers"
)
def test_drops_unmarked_comments_inside_article_element(extractor):
    layout = "<nav>{m}</nav><article><h1>{T}</h1><p>{P}</p><p>{P}</p><section><h2>{t}</h2>%s</section></article>"
    assert (
        compute_extraction_accuracy(
            extractor, layout % ("<div><b>{t}</b><p>{p}</p></div>" * 3)
        )
        >= 0.8
    )


def test_keeps_faq_section_at_end_of_article(extractor):
    layout = "<nav>{m}</nav><article><h1>{T}</h1><p>{P}</p><p>{P}</p><section><h2>{T}</h2>%s</section></article>"
    assert (
        compute_extraction_accuracy(
            extractor, layout % ("<div><b>{T}</b><p>{P}</p></div>" * 3)
        )
        >= 0.8
    )


def test_tie_breaking_drops_zero_gain_nodes_and_prefers_first_child():
    forest = Forest.parse(["<p>a<p>b<p>c"])
    for logits, text in [
        ([9, -1, -2, -1, -1, -1, -1], "b"),
        ([0, 1, 1, 0, 0, 1, 0], "a\nc"),
        ([0] * 7, ""),
    ]:
        assert forest.page_texts(decode_tree(forest, np.array(logits, float))) == [text]


def test_node_features_match_naive_traversal_and_are_independent_of_other_pages():
    forest = Forest.parse([PAGES["names"]])
    features = compute_node_features(forest)
    parents = forest.parents.tolist()
    nodes = range(len(forest.parents))

    def ancestors(node):
        return [node, *ancestors(parents[node])] if node else [0]

    def count_chars(root):
        return sum(len(forest.texts[node]) for node in nodes if root in ancestors(node))

    for node in nodes:
        subtree = [other for other in nodes if node in ancestors(other)]
        element = parents[node] if forest.texts[node] else node
        text_runs = sum(bool(forest.texts[other]) for other in subtree)
        link_chars = forest.link_chars[subtree].sum()
        size = count_chars(node)
        sibling_sizes = [
            count_chars(other)
            for other in nodes[1:]
            if parents[other] == parents[element]
        ]
        density = [
            size,
            text_runs,
            size / len(subtree),
            size / max(text_runs, 1),
            link_chars / max(size, 1),
            size / count_chars(0),
        ]
        position = [
            sum(map(len, forest.texts[:node])) / count_chars(0),
            len(ancestors(node)) - 1,
        ]
        sibling_stats = [
            len(sibling_sizes),
            np.mean(sibling_sizes),
            count_chars(element) / max(sibling_sizes),
        ]
        node_flags, ancestor_flags = forest.marks[[node]], forest.marks[ancestors(node)]
        flags = [
            any(node_flags & bit) + any(ancestor_flags & bit)
            for bit in FEATURE_BITS.values()
        ]
        actual = features[
            node, [*range(6), 12, 13, 16, 17, 18, *range(24, 24 + len(FEATURE_BITS))]
        ]
        assert actual == pytest.approx(
            [*density, *position, *sibling_stats, *flags], rel=1e-6
        )
    batch_features = compute_node_features(
        Forest.parse([PAGES["tags"], "", PAGES["names"]])
    )
    assert np.array_equal(batch_features[-len(features) :], features)


def test_accuracy_on_unseen_layouts(extractor):
    labelled = [generate_labelled_page(seed) for seed in range(10**6, 10**6 + 300)]
    actual = extractor.main_texts(
        pa.array([re.sub(' data-main="."', "", page) for page in labelled])
    ).to_pylist()
    forest = Forest.parse(labelled)
    expected = forest.page_texts(forest.labels > 0)
    assert (
        np.mean(
            [
                actual_text == expected_text
                for actual_text, expected_text in zip(actual, expected)
            ]
        )
        > 0.9
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\"& a-", *"<p <div> </div> <li> <a <!-- <svg <br> <title>".split()]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_blocks_independent_of_other_pages(
    extractor, fragments
):
    page = "".join(fragments)
    (single_text,) = extractor.main_texts(pa.array([page])).to_pylist()
    batch_texts = extractor.main_texts(
        pa.array([page, PAGES["nothing"], page])
    ).to_pylist()
    assert batch_texts == [
        single_text,
        f"Title\n{FIRST}\n{SECOND}",
        single_text,
    ] and not re.search(r"\s\s|^\s|\s$", single_text)


def test_handles_edge_case_duplicate_long_and_deeply_nested_pages(spark, extractor):
    expected = {None: "", "": "", f"<nav>{MENU_HTML}</nav>": "", FIRST: FIRST}
    expected[f"<p>{FIRST}<p>{SECOND}"] = f"{FIRST}\n{SECOND}"
    expected[f"<nav>{MENU_HTML}</nav><article>" + f"<p>{SECOND}" * 20_000] = "\n".join(
        [SECOND] * 20_000
    )
    expected["<article>" + "<div>" * 5_000 + FIRST] = FIRST
    pages_df = add_conflicting_columns(
        pages(spark, [(None, None, page) for page in expected] * 2)
    )
    assert to_multiset(
        actual := extractor.extract(pages_df).collect(), "html", "text"
    ) == Counter([*expected.items()] * 2)
    assert_input_columns_preserved(actual)
    assert extractor.extract(pages_df.limit(0)).collect() == []


def test_fit_learns_main_text_from_custom_labels(spark):
    def make_page(seed, label_attr=""):
        return f"<article><p>{prose(seed, 30)}</article><div class='comments'{label_attr}><p>{prose(seed, 5 + seed)}</div>"

    labelled = pages(
        spark,
        [(seed, "", make_page(seed, " data-main='1'")) for seed in range(40)]
        + [(99, None, None)],
    )
    extractor = MainTextExtractor.fit(labelled, max_nodes=200)
    assert extractor.main_texts(pa.array([make_page(50)])).to_pylist() == [
        prose(50, 55)
    ]
    with pytest.raises(ValueError, match="marked main text"):
        MainTextExtractor.fit(labelled.limit(0))


def test_page_texts_query_matches_regex_reference(spark, medium_tables):
    expected = []
    for row in read_rows(medium_tables, "pages"):
        article = re.sub(
            "<b>|<br>",
            "",
            re.search("(?s)<article>(.*)</article>", row["html"]).group(1),
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("</?(?:p|h1)>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert sorted(queries.page_texts(spark, medium_tables).collect()) == sorted(
        expected
    )
