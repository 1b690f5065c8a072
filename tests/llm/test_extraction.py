import math
import random
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fieldops.llm import crf, extraction
from fieldops.llm.html_blocks import parse_page
from fieldops.sources.literals import literal_frame
from tests.llm.support import (
    assert_clashing_columns_intact,
    pages,
    measure_peak_bytes,
    generate_prose,
    with_clashing_columns,
)

CHAINS = [[["a"], ["a", "b"], [], ["b"]], [], [["b"]], [["a"], ["b"]]]
LABELS = [[True, True, False, False], [], [False], [True, False]]


def score(model: crf.LinearChainCrf, chain, labels) -> float:
    positive_features = (
        features for features, label in zip(chain, labels, strict=True) if label
    )
    emission_score = sum(
        model.weights[feature] for features in positive_features for feature in features
    )
    return emission_score + sum(
        model.transitions[prev][curr] for prev, curr in pairwise(labels)
    )


def score_all_label_sequences(model: crf.LinearChainCrf, chain) -> list[float]:
    return [
        score(model, chain, labels)
        for labels in product((False, True), repeat=len(chain))
    ]


def build_chain_model(params: list[float]) -> crf.LinearChainCrf:
    return crf.LinearChainCrf(
        {"a": params[0], "b": params[1]}, [params[2:4], params[4:6]]
    )


def made_up_page(seed: int) -> tuple[str, str]:
    """Return a synthetic page and its main text. Even seeds use plain divs, not semantic containers."""
    rng = random.Random(seed)

    def generate_text(min_words: int, max_words: int) -> str:
        return generate_prose(rng.random(), rng.randint(min_words, max_words))

    def wrap_in_tag(tag: str, inner_html: str) -> str:
        tag = tag if seed % 2 else "div"
        return f"<{tag}>{inner_html}</{tag.split()[0]}>"

    headline = generate_text(3, 8)
    body = [generate_text(1, 60) + "." for _ in range(rng.randint(2, 8))]
    article = f"<h1>{headline}</h1>" + "".join(
        f"<p>{paragraph}</p>" for paragraph in body
    )
    if seed % 4 == 1:
        article += (
            f'<section id="readerComments"><p>{generate_text(20, 60)}.</p></section>'
        )
    links = "".join(
        f'<li><a href="/">{generate_text(1, 2)}</a>' for _ in range(rng.randint(2, 6))
    )
    sections = [
        wrap_in_tag("nav", f"<ul>{links}</ul>"),
        wrap_in_tag('div class="cookie-notice"', generate_text(8, 20) + ".")
        * rng.randint(0, 1),
        wrap_in_tag("article", article),
        wrap_in_tag("aside", f"<h3>{generate_text(1, 3)}</h3><ul>{links}</ul>")
        * rng.randint(0, 1),
        wrap_in_tag("footer", f"&copy; {generate_text(3, 12)}"),
    ]
    return f"<html><body>{''.join(sections)}</body></html>", "\n".join(
        [headline, *body]
    )


def make_labelled_df(spark, rows):
    return literal_frame(spark, rows, "html string, main_text string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *map(made_up_page, range(200)),
        made_up_page(0),
        (None, ""),
        ("<p>x</p>", None),
    ]
    return extraction.train_extractor(
        with_clashing_columns(make_labelled_df(spark, rows))
    )


@given(
    st.lists(st.integers(-4, 4), min_size=6, max_size=6),
    st.lists(st.sets(st.sampled_from("ab")), max_size=7),
)
def test_viterbi_finds_highest_scoring_label_sequence(params, chain):
    model = build_chain_model(params)
    assert score(model, chain, model.decode(chain)) == max(
        score_all_label_sequences(model, chain)
    )


def test_loss_and_gradient_match_brute_force():
    def reference_loss(params: np.ndarray) -> float:
        model = build_chain_model(params.tolist())
        log_z = sum(
            math.log(sum(map(math.exp, score_all_label_sequences(model, chain))))
            for chain in CHAINS
        )
        gold_score = sum(
            score(model, *example) for example in zip(CHAINS, LABELS, strict=True)
        )
        return log_z - gold_score + 0.25 * params @ params

    theta = np.random.default_rng(0).normal(size=6)
    loss, gradient = crf.CrfLoss(CHAINS, LABELS, l2=0.5).loss_and_gradient(theta)

    numerical_gradient = [
        (reference_loss(theta + 1e-7 * axis) - reference_loss(theta)) / 1e-7
        for axis in np.eye(6)
    ]
    assert loss == pytest.approx(reference_loss(theta))
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p> a \n\t b&nbsp;&amp;amp; &#233;&#x41;</p>", ["a b &amp; éA"]),
        ("<p><b>open<br><p>in<i>line</i><br>broken", ["open", "inline broken"]),
        (
            "<div>before<p>inner</p>after</div></span></p>end",
            ["before", "inner", "after", "end"],
        ),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>c --> x',
            ["x"],
        ),
        ('<p hidden>no<p>yes <span style="display: none">no</span>too', ["yes too"]),
        (
            '<b><p>badly</b> nested</p><p>cut off <a href="x',
            ["badly nested", "cut off"],
        ),
        ("<p>one<button><div>press</div></button> two", ["one two"]),
        ("<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e", list("abcde")),
        ("\N{BYTE ORDER MARK}<![if x]><![odd[ y ]]>1 < 2", ["1 < 2"]),
    ],
)
def test_parse_page_extracts_leaf_blocks(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


@given(
    st.lists(
        st.sampled_from(
            "<|>|</|<!|<![|--|&#|;|=|'| |p|li|svg|a|div|hidden|9".split("|")
        )
    )
)
def test_malformed_html_has_features_for_each_block(fragments):
    page = parse_page("".join(fragments))
    assert len(list(extraction.block_features(page))) == len(page.blocks)


def test_decoding_long_page_uses_bounded_memory():
    page = parse_page("<p>Some words.</p>" * 8000)
    model = crf.LinearChainCrf({}, [[0, 0], [0, 0]])
    assert (
        measure_peak_bytes(lambda: model.decode(extraction.block_features(page)))
        < 300 * 8000
    )


def test_extracts_main_text_from_held_out_pages(spark, model):
    held_out = {n: made_up_page(n) for n in range(1000, 1200)}
    input_df = pages(spark, [(n, None, html) for n, (html, _) in held_out.items()])
    rows = extraction.extract_main_text(input_df, model).collect()
    assert sum(row.text == held_out[row.page_id][1] for row in rows) >= 0.98 * len(
        held_out
    )


def test_extraction_handles_edge_case_pages(spark, model):
    html, text = made_up_page(3)
    lines = [generate_prose(n, 12) + "." for n in range(20_000)]
    long_html = html.replace("</article>", f"<p>{'<p>'.join(lines)}</article>")
    nested_html = html.replace("<article>", "<div><b>" * 5000 + "<article>")
    expected = {
        None: "",
        "": "",
        "<script>x</script>": "",
        html: text,
        nested_html: text,
    }
    expected |= {
        long_html: "\n".join([text, *lines]),
        f"{html}<nav>&#{'9' * 5000};": text,
    }
    input_df = pages(spark, [(None, None, page) for page in [*expected, html]])

    rows = extraction.extract_main_text(
        with_clashing_columns(input_df, "text"), model
    ).collect()

    assert_clashing_columns_intact(rows)
    assert [row.text for row in rows] == [*expected.values(), text]


def test_extracts_article_despite_misleading_css_classes(spark, model):
    html, text = made_up_page(1)
    wrapped = html.replace(
        "<article>", '<div id="sidebar-layout"><article class="comments-open">'
    )
    input_df = pages(
        spark, [(1, "", wrapped.replace("</article>", "</article></div>"))]
    )
    assert extraction.extract_main_text(input_df, model).first().text == text


def test_labels_only_pages_with_semantic_markup(spark):
    (semantic_html, text), (plain_html, _) = made_up_page(1), made_up_page(2)
    input_df = pages(
        spark, [(1, "", semantic_html), (2, "", plain_html), (3, "", None)]
    )
    rows = extraction.label_by_markup(input_df).collect()
    assert [row.main_text for row in rows] == [text, None, None]


def test_empty_training_set_extracts_no_text(spark):
    model = extraction.train_extractor(make_labelled_df(spark, []))
    assert (
        extraction.extract_main_text(pages(spark, [(1, "", "<p>x")]), model)
        .first()
        .text
        == ""
    )
    assert extraction.extract_main_text(pages(spark, []), model).collect() == []
