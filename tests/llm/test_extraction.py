"""Test main text extraction and HTML boilerplate removal. All pages are synthetic."""

from functools import partial
from itertools import compress, pairwise, product
from random import Random

import pytest

from tests.llm.corpus import assert_operator_contract
from tests.support import as_tuples, make_df
from tillhouse.llm.crf import ChainCrf, train_crf
from tillhouse.llm.extraction import extract_main_text, main_text, train_extractor
from tillhouse.llm.html_blocks import parse_leaf_blocks
from tillhouse.llm.html_layouts import generate_layout_pages

FIRST_PARAGRAPH = "The river rose for three days, and by the fourth the lower town had moved its goods up the hill."
SECOND_PARAGRAPH = "Nobody was hurt, the mayor said, although the old bridge will stay shut until engineers have seen it."
BOILERPLATE_TEXT = "We and our partners would like to tell you about something else entirely, at considerable length."
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><h2>What next</h2><p>Wait.</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"Flood\n{FIRST_PARAGRAPH}\nWhat next\nWait.\n{SECOND_PARAGRAPH}"
NAV_HTML = "<ul><li><a href='/'>Home</a><li><a href='/news'>Local news</a></ul>"
COMMENTS_HTML = "<div id=comments>" + f"<p>{BOILERPLATE_TEXT}" * 9


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(make_df(spark, [], "html string"))


@pytest.mark.parametrize(
    "html",
    [
        f"<header><h1>Daily</h1>{NAV_HTML}</header><article>{ARTICLE_HTML}</article><aside><p>{BOILERPLATE_TEXT}</aside><footer>{BOILERPLATE_TEXT}",
        f"<div id=cookie-bar><p>{BOILERPLATE_TEXT}</div><div class='postBody'>{ARTICLE_HTML}</div><div id=comments><p>{BOILERPLATE_TEXT}<p>{BOILERPLATE_TEXT}",
        f"<main><article>{ARTICLE_HTML}<div class=ad>{BOILERPLATE_TEXT}</div><section class=comments><article><p>{BOILERPLATE_TEXT}</article>",
        f"<article>{ARTICLE_HTML}<form><p>{BOILERPLATE_TEXT}<label>Name</label><button>Send</button></form><footer>Filed today.</footer>",
        f"<form><div class='layout with-sidebar'><main>{ARTICLE_HTML}</main><div class=sidebar>{BOILERPLATE_TEXT}</div></div></form>",
        f"<div>{NAV_HTML}</div><div>{ARTICLE_HTML}</div><div>{NAV_HTML}&copy; Daily</div>",
        f"<table><tr><td>{NAV_HTML}<td>{ARTICLE_HTML}<tr><td>&copy; Daily</table>",
        ARTICLE_HTML,
    ],
)
def test_extracts_article_from_unseen_layouts(model, html):
    assert main_text(html, model) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "html",
    [
        f"<article class='post has-comments'>{ARTICLE_HTML}</article>",
        f"<article class='post comments-open'>{ARTICLE_HTML}</article>",
        f"<article class='post category-social tag-legal'>{ARTICLE_HTML}</article>{COMMENTS_HTML}",
        f"<main class=sidebar-right>{ARTICLE_HTML}</main><aside>{BOILERPLATE_TEXT}</aside>{COMMENTS_HTML}",
        f"<div class='layout sidebar-right'><article>{ARTICLE_HTML}</article></div>{COMMENTS_HTML}",
        f"<article>{ARTICLE_HTML.replace('<p>', '<p class=margin-bottom>')}</article>",
        f"<article>{ARTICLE_HTML.replace('</h1>', '</h1><div class=content-no-ads>')}</article>",
        f"<a name=top><div>{ARTICLE_HTML}</div>",
        f"<nav>{NAV_HTML}<main>{ARTICLE_HTML}</main>",
        f"<header>{NAV_HTML}<article>{ARTICLE_HTML}</article><footer>{BOILERPLATE_TEXT}</footer>",
        f"<article>{ARTICLE_HTML.replace('<h1>', '<h1 class=header>').replace('<h2>', '<h2 class=sub-head>')}</article>",
    ],
)
def test_keeps_article_with_boilerplate_like_markup(model, html):
    assert main_text(html, model) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "html",
    [
        f"<div>{ARTICLE_HTML}</div><div class=related><article><h1>Elsewhere</h1><p>{BOILERPLATE_TEXT}</article></div>",
        f"<div id=header><div class=text-center><h1>Daily</h1></div></div><div>{ARTICLE_HTML}</div>",
        f"<div class=modal><div class=body><h1>Cookies</h1><p>{BOILERPLATE_TEXT}</div></div><article>{ARTICLE_HTML}</article>",
        f"<article>{ARTICLE_HTML}</article>{COMMENTS_HTML}<h1>Have your say</h1>",
        f"<article><header>{NAV_HTML}{ARTICLE_HTML.replace('</h1>', '</h1></header>')}</article>",
        f"<div class=page-content><div id=header><h2>Daily</h2><p>{BOILERPLATE_TEXT}</div><article>{ARTICLE_HTML}</article></div>",
    ],
)
def test_removes_boilerplate_with_article_like_markup(model, html):
    assert main_text(html, model) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "insert",
    [
        f"<ins class=adsbygoogle>{BOILERPLATE_TEXT}</ins>",
        f"<span class=advert>{BOILERPLATE_TEXT}</span>",
        f"<p class=sr-only>{BOILERPLATE_TEXT}</p>",
        f"<div class=related><article><h1>Elsewhere</h1><p>{BOILERPLATE_TEXT}</article></div>",
        f"<article class=comment><p>{BOILERPLATE_TEXT}</article>",
    ],
)
def test_removes_boilerplate_between_paragraphs(model, insert):
    assert (
        main_text(
            f"<article>{ARTICLE_HTML.replace('<h2>', insert + '<h2>')}</article>", model
        )
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<p>a <x-term>b</x-term> c<o:p></o:p><math><mi>d</mi></math>", ["a b cd"]),
        ("<x-card>a</x-card><x-card>b</x-card>", ["a", "b"]),
        ("<p>a <button>no</button><input>b", ["a b"]),
        ("<pre><span class=comment>a</span> b</pre>", ["a b"]),
        ("<!-->a<!--->b<!-- no --!>c", ["abc"]),
        ("\N{BYTE ORDER MARK}<p>a", ["a"]),
        ("a</p>b</br>c", ["a", "b c"]),
        ("<script src='x'/>a<script src=//y/>no()</script>b", ["ab"]),
    ],
)
def test_parser_splits_text_only_at_block_boundaries(html, texts):
    assert [block.text for block in parse_leaf_blocks(html)] == texts


def test_exact_match_rate_on_held_out_pages(model):
    assert (
        sum(
            main_text(html, model) == text
            for html, text in generate_layout_pages(200, seed=1)
        )
        >= 180
    )


def test_parser_drops_hidden_text_and_decodes_entities():
    html = (
        "<head><title>no</title><script>a='</p>no'</script><body><!-- no --><p>a<b>b</b>\n &amp;lt;&nbsp;c<br>d"
        "<p hidden>no<p>e<style>no</style><span style='display: none'>no</span>f</i>"
        "<svg><g>no</g></svg></p>g<hr>&#x1F33F;"
    )
    assert [block.text for block in parse_leaf_blocks(html)] == [
        "ab &lt; c d",
        "ef",
        "g",
        "🌿",
    ]


def test_parser_preserves_word_order_in_malformed_html():
    rng = Random(0)
    tags = (
        "a article b br div form h1 header html li main nav p span td tr x-card".split()
    )
    fragments = [
        template.format(tag)
        for tag in tags
        for template in ("<{}>", "</{}>", "<{} class=ad>", "<{}/>")
    ]
    for _ in range(500):
        blocks = parse_leaf_blocks(
            "".join(
                f"{rng.choice(fragments)}{rng.choice(fragments)} {word} "
                for word in range(20)
            )
        )
        assert " ".join(block.text for block in blocks) == " ".join(map(str, range(20)))


def test_viterbi_finds_highest_scoring_label_sequence():
    rng = Random(0)
    for _ in range(50):
        weights = {feature: rng.gauss(0, 1) for feature in "abcdefg"}
        transitions = [[rng.gauss(0, 1) for _ in range(2)] for _ in range(2)]
        scores = {
            labels: sum(compress(weights.values(), labels))
            + sum(transitions[a][b] for a, b in pairwise(labels))
            for labels in product((False, True), repeat=len(weights))
        }
        assert tuple(ChainCrf(weights, transitions).decode(list(weights))) == max(
            scores, key=scores.get
        )


def test_crf_learns_label_transitions():
    crf = train_crf([("y???", [True] * 4), ("n???", [False] * 4)] * 20)
    assert crf.decode("y??") == [True] * 3 and crf.decode("n??") == [False] * 3


def test_custom_training_labels_override_default_extraction(spark, model):
    html = f"<article>{ARTICLE_HTML}<pre>{BOILERPLATE_TEXT}</pre></article>"
    examples = [(f"{html}<!-- {i} -->", ARTICLE_TEXT) for i in range(200)]
    training_df = make_df(
        spark, [*examples, (html, None)], "html string, wanted string"
    )
    assert main_text(html, model) == f"{ARTICLE_TEXT}\n{BOILERPLATE_TEXT}"
    assert main_text(html, train_extractor(training_df, "wanted")) == ARTICLE_TEXT


def test_handles_empty_deeply_nested_and_long_pages(spark, model):
    long_text = "\n".join([FIRST_PARAGRAPH] * 20_000)
    expected_by_html = {
        None: "",
        "": "",
        f"<nav>{NAV_HTML}</nav><![bad <": "",
        "<nav>&#" + "9" * 5000 + "<a x='" * 50_000: "",
        "<article>"
        + "<div><b>" * 20_000
        + ARTICLE_HTML
        + "</i>" * 20_000: ARTICLE_TEXT,
        "<article><p>" + long_text.replace("\n", "<p>"): long_text,
    }
    extracted_df = extract_main_text(
        make_df(spark, [(html,) for html in expected_by_html], "html string"), model
    )
    assert as_tuples(extracted_df.drop("html")) == [
        (text, len(text)) for text in expected_by_html.values()
    ]


def test_satisfies_operator_contract(spark, model):
    assert_operator_contract(
        partial(extract_main_text, model=model),
        make_df(spark, [(None,), (ARTICLE_HTML,)], "html string"),
    )
