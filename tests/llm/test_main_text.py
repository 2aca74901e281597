import numpy as np
import pytest

from tests.llm.support import collect_sorted, generate_text, with_conflicting_columns
from tillwise.llm.main_text import fit_to_corpus, with_main_text
from tillwise.llm.page_blocks import parse_blocks
from tillwise.llm.page_examples import generate_labelled_pages
from tillwise.sources.local import create_local_dataframe

ARTICLE = [
    "Tides & harbours",
    generate_text(1, 60),
    "Short one.",
    generate_text(2, 90),
    "A heading",
    generate_text(3, 40),
]
# Hand-written synthetic HTML templates. Numbered placeholders are indices into ARTICLE.
LAYOUTS = {
    "semantic": """<title>Site</title><header><h1>The Daily</h1><nav>{links}</nav></header><main><article><h1>{0}</h1>
        <p>{1}<p>{2}</p><aside>{filler}</aside><p>{3}</p><h2>{4}</h2><p>{5}</p></article><section id=comments>
        <h2>2 comments</h2><article><p>{filler}</p></article></section></main><footer>{filler}</footer>""",
    "class names": """<body class="has-sidebar"><div class="cookieBar">{filler}</div><div id="menu">{links}</div>
        <div class="sidebar"><p>{filler}</p></div><div class="post"><h1>{0}</h1><p>{1}</p><p>{2}</p>
        <div class="ad">{filler}</div><p>{3}</p><h3>{4}</h3><p>{5}</p>
        <div class="comments"><p>{filler}</p></div></div>""",
    "no hints": """<div>{links}</div><div><div><h1>{0}</h1><p>{1}</p><p>{2}</p><p>{3}</p><h2>{4}</h2><p>{5}</p></div>
        <div><h3>Replies</h3><div><b>kim</b><p>{filler}</p></div><div><b>lee</b><p>{filler}</p></div></div></div>
        <form><label>Email</label><input></form><div>&copy; 2020 The Daily</div>""",
    "table": """<table><tr><td>{links}<td><h1>{0}</h1><p>{1}<p>{2}<p>{3}<h2>{4}</h2><p>{5}<tr><td>{links}</table>""",
}


def make_pages_df(spark, html_pages):
    return create_local_dataframe(
        spark, enumerate(html_pages), "page_id long, html string"
    ).coalesce(2)


@pytest.fixture(scope="module")
def extract(spark):
    network = fit_to_corpus(
        make_pages_df(spark, [None, "", "<nav>Home</nav><article><p>Some text."])
    )

    def extract_texts(html_pages):
        rows = collect_sorted(
            with_main_text(
                with_conflicting_columns(make_pages_df(spark, html_pages), "text"),
                network,
            ),
            "page_id",
        )
        return [row["text"] for row in rows]

    return extract_texts


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n\t d<p>&lt;e&gt; &#233;&nbsp;&amp;amp;",
            ["a bc d", "<e> é &amp;"],
        ),
        (
            "<script>'</p>'</script><style>p{}</style><!-- x --><svg><title>t</title></svg>a<br>b",
            ["a", "b"],
        ),
        ("</div>a<div>b</span></div>c<![if x]><![bad", ["a", "b", "c"]),
        ("<ul><li>a<ul><li>b</ul><li>c &am", ["a", "b", "c &am"]),
        ("<p>cut off <a hre", ["cut off"]),
    ],
)
def test_parse_blocks_handles_malformed_html(html, blocks):
    assert [block.text for block in parse_blocks(html)] == blocks


def test_extracts_article_from_each_layout(extract):
    boilerplate = {
        "links": "<ul><li><a href=/>News</a><li><a href=/>Sport</a></ul>",
        "filler": generate_text(9, 30),
    }
    escaped = [block.replace("&", "&amp;").replace(" ", "\n  ", 1) for block in ARTICLE]
    actual = extract(
        layout.format(*escaped, **boilerplate) for layout in LAYOUTS.values()
    )
    assert dict(zip(LAYOUTS, actual)) == dict.fromkeys(LAYOUTS, "\n".join(ARTICLE))


def test_unseen_pages_are_extracted_accurately(extract):
    html_pages, expected_texts = zip(*generate_labelled_pages(300, seed=99))
    line_sets = [
        (set(actual.split("\n")), set(expected.split("\n")))
        for actual, expected in zip(extract(html_pages), expected_texts)
    ]
    assert (
        np.mean(
            [
                len(actual & expected) / len(actual | expected)
                for actual, expected in line_sets
            ]
        )
        > 0.95
    )


def test_handles_empty_deeply_nested_and_very_long_pages(extract):
    lines = [generate_text(seed, 12) for seed in range(10_000)]
    long_html = "<nav><a href=/>Home</a></nav><article><p>" + "<p>".join(lines)
    nested_html = "<div>" * 50_000 + f"<article><p>{ARTICLE[1]}"
    assert extract([None, "", "<p> </p>", long_html, nested_html, nested_html]) == [
        "",
        "",
        "",
        "\n".join(lines),
        ARTICLE[1],
        ARTICLE[1],
    ]
    assert extract([]) == []
