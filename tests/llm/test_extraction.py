"""Tests for HTML leaf block parsing, the CRF against brute-force enumeration, and extraction on held-out pages."""

import html
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from classwright.llm.chain_crf import LabelledSequences, viterbi
from classwright.llm.extraction import BlockLabellerTrainer, label_by_markup
from classwright.llm.html_blocks import extract_leaf_blocks
from classwright.llm.tables import PAGES
from classwright.session import create_local_df
from tests.helpers import get_executed_plan
from tests.llm.corpus import bag, prose, stored, with_colliding_columns

RNG = np.random.default_rng(11)


@pytest.fixture(scope="module")
def labeller(spark, small_dir):
    return BlockLabellerTrainer().fit(
        label_by_markup(PAGES.read(spark, small_dir).filter("page_id % 2 = 0"))
    )


def path_score(labels, scores, links, transitions):
    steps = zip(links, labels, labels[1:], strict=False)
    return np.dot(labels, scores) + sum(
        transitions[link][prev_label][label] for link, prev_label, label in steps
    )


# The markup is synthetic, and some of it is intentionally malformed.
@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        (
            "<p>a<b>b</b> \n c<br>d<p>&amp;lt; &#233;&nbsp;&copy</p>",
            ["ab c d", "&lt; é ©"],
        ),
        (
            "<title>t</title><script>x='</p><p>'</script><style>p{}</style><!-- <p>c</p> -->text",
            ["text"],
        ),
        (
            "<div>before<p>inside</p>after</div></div></span>stray",
            ["before", "inside", "after", "stray"],
        ),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>",
            ["a", "b", "c", "d", "e"],
        ),
        (
            "<p title='a>b'>1 < 2<svg><title>icon</title><text>x</text></svg> <button>go</button>!",
            ["1 < 2 !"],
        ),
        ("<p>cut off<a href='", ["cut off"]),
        ("<![odd[x]]><?php ?><p>&#x110000;&#xD800;</p>", ["\ufffd\ufffd"]),
        pytest.param(
            f"&#{'9' * 5000};&#{'0' * 5000}65;", ["\ufffdA"], id="long references"
        ),
        pytest.param("kept" + "<a b='<!--" * 100_000, ["kept"], id="nothing ends"),
        pytest.param("<div>" * 20_000 + "deep", ["deep"], id="deep"),
    ],
)
def test_extracts_leaf_blocks(markup, texts):
    assert [block.text for block in extract_leaf_blocks(markup)] == texts


def test_blocks_record_ancestry_and_link_share():
    markup = "<main class='has-sidebar'><p><a>ab</a>cd<div id='userComments'><h2 id='ads'>x</h2></div><p hidden>y"
    first, second, third = extract_leaf_blocks(markup)
    assert (first.link_share, first.ancestry.tags, first.ancestry.is_plain) == (
        0.5,
        {"main", "p"},
        True,
    )
    assert (second.ancestry.tags, second.ancestry.cues) == (
        {"main", "div", "h2"},
        {"content", "comments"},
    )
    assert third.ancestry.nearest_cues == {"hidden"}


@pytest.mark.parametrize("length", range(8))
def test_viterbi_matches_brute_force(length):
    chain = (
        RNG.normal(size=length).tolist(),
        RNG.integers(2, size=length)[1:].tolist(),
        2 * RNG.normal(size=(2, 2, 2)),
    )
    assert tuple(viterbi(*chain)) == max(
        product([0, 1], repeat=length), key=lambda labels: path_score(labels, *chain)
    )
    assert viterbi([0.0] * length, chain[1], np.zeros((2, 2, 2))) == [0] * length


def test_crf_loss_and_gradients_match_reference():
    position = np.array([0, 1, 2, 3, 0, 0, 1])
    links = RNG.integers(2, size=7)
    labels = RNG.integers(2, size=7)
    sequences = LabelledSequences(
        position, links, labels, np.arange(14) // 2, RNG.integers(3, size=14)
    )
    params = RNG.normal(size=11)

    def reference_loss(weights):
        scores = weights[sequences.features].reshape(7, 2).sum(axis=1)
        total = 0
        for span in (slice(0, 4), slice(4, 5), slice(5, 7)):
            chain = scores[span], links[span][1:], weights[3:].reshape(2, 2, 2)
            path_scores = [
                path_score(labelling, *chain)
                for labelling in product([0, 1], repeat=len(scores[span]))
            ]
            total += np.logaddexp.reduce(path_scores) - path_score(labels[span], *chain)
        return total

    actual_loss, *gradients = sequences.loss_and_gradients(
        params[:3], params[3:].reshape(2, 2, 2)
    )
    numerical_gradients = [
        (reference_loss(params + delta) - reference_loss(params - delta)) / 2e-6
        for delta in np.eye(11) * 1e-6
    ]
    assert actual_loss == pytest.approx(reference_loss(params))
    np.testing.assert_allclose(
        np.concatenate(gradients, axis=None), numerical_gradients, atol=1e-6
    )


def test_extracts_exact_article_text_from_held_out_pages(spark, small_dir, labeller):
    def get_article_text(markup):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", " ", b)).split())
                    for b in blocks
                ),
            )
        )

    extracted_df = labeller.extract(
        PAGES.read(spark, small_dir).filter("page_id % 2 = 1")
    )
    pages = [
        row
        for row in stored(small_dir, "pages", "page_id", "url", "html")
        if row[0] % 2
    ]
    assert bag(extracted_df) == Counter(
        (page_id, url, get_article_text(page), len(get_article_text(page)))
        for page_id, url, page in pages
    )
    assert "Exchange" not in get_executed_plan(extracted_df)


def test_crf_learns_from_custom_labels(spark):
    def make_page(seed):
        main_text = prose(seed, 20)
        boilerplate = prose(-seed - 1, 20)
        return (
            f"<article><p>{boilerplate}</p></article><aside><p>{main_text}</p></aside>",
            main_text,
        )

    labelled_df = create_local_df(
        spark,
        [*map(make_page, range(20)), (None, "x"), ("", "")],
        "html string, main_text string",
    )
    held_out_df = create_local_df(spark, [(1, "u", make_page(99)[0])], PAGES.schema)
    assert (
        BlockLabellerTrainer().fit(labelled_df).extract(held_out_df).first().text
        == make_page(99)[1]
    )
    with pytest.raises(ValueError, match="no labelled page"):
        BlockLabellerTrainer().fit(labelled_df.limit(0))


def test_handles_edge_case_rows_and_empty_input(spark, labeller):
    paragraphs = [f"{prose(seed, 30)} 😀." for seed in range(5000)]
    long_page = f"<article><p>{'<p>'.join(paragraphs)}"
    expected_texts = {
        None: "",
        "": "",
        "<script>x</script>": "",
        long_page: "\n\n".join(paragraphs),
    }
    rows = [
        (page_id, url, markup)
        for markup in expected_texts
        for page_id, url in [(1, "u"), (1, "u"), (None, None)]
    ]
    pages = with_colliding_columns(
        create_local_df(spark, rows, PAGES.schema)
    ).selectExpr("*", "1 AS text", "2 AS n_chars")
    assert bag(labeller.extract(pages)) == Counter(
        (*row[:2], expected_texts[row[2]], len(expected_texts[row[2]])) for row in rows
    )
    assert labeller.extract(pages.limit(0)).count() == 0
