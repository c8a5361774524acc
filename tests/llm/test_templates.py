"""All sites, articles and reader comments in this file are synthetic."""

import random
from collections import defaultdict

import pytest

from hazeline.llm import templates
from hazeline.llm.articles import extract_article_blocks
from hazeline.llm.markup import read_page
from hazeline.llm.templates import extract_articles
from tests.llm.samples import make_df, prose, to_multiset

PAGE_SCHEMA = "page_id LONG, url STRING, html STRING"


def make_sentence(seed: int, n_words: int) -> str:
    return " ".join(prose(seed, n_words, kinds=300))


def make_non_semantic_page(page_id: int, article: list[str]) -> str:
    """Build a page with no semantic tags or class names and more boilerplate than article text."""
    comments = "".join(
        f"<div class=k><p>{make_sentence(900 + 9 * page_id + i, 12)}</p><p>Answer this</p></div>"
        for i in range(page_id % 4)
    )
    return (
        f"<body><div><a href=/>Home</a> <a href=/{page_id}>Next</a></div>"
        f"<div><p>{make_sentence(1, 300)}</p></div>"
        f"<div><h1>{article[0]}</h1><p>{'<p>'.join(article[1:])}<p>Join our list!</p>"
        f"<div class=j>{comments}</div></div>"
        f"<div>{make_sentence(2 + page_id % 2, 90)}</div><div>Page {page_id} of our site</div>"
    )


def test_template_removes_boilerplate_from_non_semantic_pages(spark):
    articles = [
        [
            make_sentence(100 + n, 4),
            *(make_sentence(200 + 9 * n + p, 30) for p in range(1 + n % 3)),
        ]
        for n in range(16)
    ]
    for article in articles[::2]:
        article.append("Many articles quote this line.")
    articles[5] = ["Short", "note"]
    rows = [
        (n, f"https://News.test/{n}", make_non_semantic_page(n, a))
        for n, a in enumerate(articles)
    ]
    actual = extract_articles(make_df(spark, rows, PAGE_SCHEMA)).collect()
    assert {row.page_id: row.blocks for row in actual} == dict(enumerate(articles))


def make_article(n: int) -> list[str]:
    return [
        make_sentence(10_000 + n, 4),
        *(make_sentence(20_000 + 9 * n + p, 30) for p in range(1 + n % 3)),
    ]


def render_layout(layout: str, page_id: int) -> str:
    title, *body = make_article(page_id)
    paragraphs = "".join(f"<p>{text}</p>" for text in body)
    return "<body>" + layout.format(
        title=title, body=paragraphs, other=make_sentence(30_000 + page_id, 6)
    )


def find_misextracted_pages(spark, pages: list[str]) -> list[int]:
    """Extract articles from one host's pages and return the IDs of those with unexpected output."""
    rows = [(n, f"https://news.test/{n}", html) for n, html in enumerate(pages)]
    actual = dict(
        extract_articles(make_df(spark, rows, PAGE_SCHEMA))
        .select("page_id", "blocks")
        .collect()
    )
    return [n for n in range(len(pages)) if actual[n] != make_article(n)]


@pytest.mark.parametrize(
    "common",
    [
        "<main><article><h1>{title}</h1>{body}</article></main>",
        "<div>{other}</div><div><h1>{title}</h1>{body}<p>Follow us!</p></div>",
    ],
)
def test_rare_layout_on_large_host_gets_own_template(spark, common):
    pages = [make_non_semantic_page(n, make_article(n)) for n in range(16)]
    assert (
        find_misextracted_pages(
            spark, pages + [render_layout(common, n) for n in range(16, 1000)]
        )
        == []
    )


def test_outlier_layout_does_not_leak_boilerplate_into_articles(spark):
    header = "<header><h1>News</h1></header><div class=top>{other}</div><main>"
    common = (
        header + "<article><h2>{title}</h2><div class=z>{other}</div>{body}</article>"
    )
    outlier = header + "<article class=wide><h2>{title}</h2>{body}</article>"
    assert (
        find_misextracted_pages(
            spark, [render_layout(common if n else outlier, n) for n in range(12)]
        )
        == []
    )


def test_single_page_layout_variant_uses_host_template(spark):
    pages = [make_non_semantic_page(n, make_article(n)) for n in range(16)]
    pages[3] += "<section>Today only</section>"
    assert find_misextracted_pages(spark, pages) == []


def test_rare_slots_are_learned_and_templates_are_pruned_per_page(spark, monkeypatch):
    template_sizes = []
    build_templates = templates._templates

    def record_template_size(*dfs):
        templates_df = build_templates(*dfs)
        template_sizes.extend(
            templates_df.selectExpr("max(size(slots) + size(texts))").first()
        )
        return templates_df

    monkeypatch.setattr(templates, "_templates", record_template_size)
    layout = (
        "<article><h1>{title}</h1>{body}<p class=s%d>Part of a series</p></article>"
    )
    assert (
        find_misextracted_pages(
            spark, [render_layout(layout % (n % 90), n) for n in range(360)]
        )
        == []
    )
    assert template_sizes[0] < 20


# Each {other} placeholder is filled with random per-page text that is not part of the article.
LAYOUTS = [
    "<header><h1>{other}</h1></header><main><article><h2>{title}</h2>{body}</article>"
    "<section class=comments>{comments}</section></main><aside>{other}</aside>",
    "<div>{menu}</div><div>{other}</div><div><h2>{title}</h2>{body}</div><div>{comments}</div>",
    "<div class=box>{other}</div><div class=box><h2>{title}</h2>{body}</div><div class=box>{other}",
    "<div class=c1>{other}</div><div class=c2><h1>{title}</h1>{boxes}</div><div class=c3>{other}",
    "<div>{other}</div>{menu}<h1>{title}</h1>{body}<div>{other}</div>",
    "<div class=post><h1>{title}</h1>{body}<div class=q><h3>Your say</h3>{comments}</div></div>",
    "<div><h1>{title}</h1><div class=a>{menu}</div><div class=b>{body}</div><div class=c>{other}",
    "<table><tr><td>{other}<tr><td>{menu}<td><b>{title}</b>{body}<td>{other}</table>",
]


def test_templates_are_learned_per_host(spark):
    rng, rows, expected = random.Random(7), [], {}

    def random_text() -> str:
        return make_sentence(rng.randrange(10**9), rng.randint(8, 50))

    for page_id in range(24 * len(LAYOUTS)):
        host, (title, *body) = page_id % len(LAYOUTS), [
            random_text() for _ in range(rng.randint(2, 8))
        ]
        placeholders = defaultdict(
            random_text,
            title=title,
            body="".join(f"<p>{text}</p>" for text in body),
            boxes="".join(f"<div>{text}</div>" for text in body),
            menu=f"<ul><li><a href=/>{random_text()}</a></ul>",
            comments="".join(
                f"<div><p>{random_text()}</p></div>" for _ in range(rng.randint(0, 8))
            ),
        )
        rows.append(
            (
                page_id,
                f"//{host}.test/",
                "<body>" + LAYOUTS[host].format_map(placeholders),
            )
        )
        expected[page_id] = [title, *body]
    result_df = extract_articles(make_df(spark, rows, PAGE_SCHEMA)).select(
        "page_id", "blocks"
    )
    assert dict(result_df.collect()) == expected


def test_preserves_text_of_duplicates_edge_cases_and_long_pages(spark):
    long_text = make_sentence(1, 100_000)
    near_duplicate = (
        "<nav>Menu</nav><article><h1>Title</h1><p>One story</p><p>{}</p></article>"
    )
    cases = [
        ((n, "http://copies.test/", near_duplicate.format(n)), f"Title One story {n}")
        for n in range(6)
    ]
    cases += [((7, "http://twins.test/", "<p>Again</p>"), "Again")] * 5
    cases += [
        ((None, None, "<p>No host"), "No host"),
        ((8, "::junk", "plain text"), "plain text"),
        ((9, "http://copies.test/", None), ""),
        ((10, "http://copies.test/", ""), ""),
        (
            (11, "http://long.test/", "<div>" * 5000 + long_text.replace(" ", "<p>")),
            long_text,
        ),
    ]
    result_df = extract_articles(make_df(spark, [row for row, _ in cases], PAGE_SCHEMA))
    assert to_multiset(
        result_df.select("page_id", "url", "text").collect()
    ) == to_multiset((*row[:2], text) for row, text in cases)
    assert extract_articles(make_df(spark, [], PAGE_SCHEMA)).collect() == []


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<p>a&amp;b &lt;p&gt; &#233;&nbsp;\n x<b>y</b><br>z", ["a&b <p> é xy z"]),
        (
            '<title>T</title><script>s="</p>"</script><style>p{}</style><!-- <p>c --><p>a',
            ["a"],
        ),
        ('<p title="a > b">1 < 2</p><p hidden>no</p><p>cut <a hr', ["1 < 2", "cut"]),
        ("<p><b>open<br><p>next</b></i></p></div>", ["open", "next"]),
        ("<nav>menu</nav><footer>legal</footer>", []),
        ("<p>&#" + "9" * 5000 + ";", ["�"]),
        (
            "<header>Site</header><article><header><h1>Head</h1>By me</header><p>Body"
            "<div class='ad-slot'>Buy</div><ul><li>one<li>two</ul><ul><li><a href=x>tag</a></ul>"
            "<form>Mail<button>Go</button></form><aside>More</aside></article>"
            "<div id=comments><article>A far longer comment than the whole article</article></div>",
            ["Head", "Body", "one", "two"],
        ),
        (
            "<form><div class='page has-sidebar'><h1>Head</h1><div class=story><p>The whole story"
            "<p>goes on here</div><div class=sideBar role=complementary>Side</div></div></form>",
            ["Head", "The whole story", "goes on here"],
        ),
        (
            "<main><h1>Head</h1><p>Lead</p><div class=text><p>A much longer body of the story</p>"
            "</div><p>Closing</p></main><div>Elsewhere</div>",
            ["Head", "Lead", "A much longer body of the story", "Closing"],
        ),
        (
            "<div class=post><h1>Head</h1><p>Lead</p><div class=text><p>A much longer body of the"
            " story than its lead</p></div><p>Closing</p></div><div>Elsewhere</div>",
            [
                "Head",
                "Lead",
                "A much longer body of the story than its lead",
                "Closing",
            ],
        ),
        (
            "<table><tr><td><a href=a>Home</a><td><h1>Head</h1><p>The story itself<td>Ad</table>",
            ["Head", "The story itself"],
        ),
    ],
)
def test_page_without_template_falls_back_to_markup_heuristics(source, blocks):
    assert extract_article_blocks(read_page(source)) == blocks
