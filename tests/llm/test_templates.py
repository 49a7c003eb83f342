"""Tests for template inference and main text extraction. All sites and pages are synthetic."""

from collections import Counter, defaultdict

import pytest

from musterbook.llm.markup import Page
from musterbook.llm.slots import TEXT, extract_article_text
from musterbook.llm.templates import infer_templates, extract_main_text
from tests.llm.support import sorted_tuples, random_text, with_conflicting_columns

# These layouts have no semantic tags or class names that identify the article.
LAYOUTS = {
    "divs.test": """<div class=a>The Daily Made-Up</div><div class=b>{extra}</div>
        <div class=c>{article}<p>Tell your friends about us!</p></div>
        <div class=d>{records}</div><div class=e>{terms}</div>""",
    "bare.test": "<div><p>{terms}</p></div><div>{article}</div><div>Seen {number} times</div>",
    "table.test": """<table><tr><td class=l>{terms}<td class=m>{article}<td class=r>{extra}
        </table>""",
}


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


def make_site_page(host, page_index):
    # The last page's article is shorter than the surrounding boilerplate.
    lines = [
        random_text(f"{host} {page_index} {n}", 40) for n in range(2 + page_index % 3)
    ]
    lines = ["Only a few words are here."] if page_index == 7 else lines
    record = "<div class=f><div class=g>{}</div><p>{}</p></div>"
    html = LAYOUTS[host].format(
        article="".join(f"<p>{line}</p>" for line in lines),
        records="".join(
            record.format(n, random_text(page_index * 9 + n, 50))
            for n in range(page_index % 4)
        ),
        extra=random_text(page_index, 12),
        terms=random_text("terms", 400),
        number=page_index,
    )
    return f"https://{host}/{page_index}", html, "\n".join(lines)


def test_extracts_articles_using_template_inferred_per_host(spark):
    site_pages = [
        make_site_page(host, page_index) for host in LAYOUTS for page_index in range(8)
    ]
    pages_df = pages(
        spark, [(n, url, html) for n, (url, html, _) in enumerate(site_pages)]
    )
    texts = dict(extract_main_text(pages_df).select("url", "text").collect())
    assert texts == {url: text for url, _, text in site_pages}
    assert all(
        extract_article_text(Page(html), {}) != text for _, html, text in site_pages
    )


def test_equivalence_classes_group_tokens_by_occurrence_vector(spark):
    site_pages = [
        make_site_page(host, page_index) for host in LAYOUTS for page_index in range(8)
    ]
    expected = defaultdict(set)
    actual = defaultdict(set)
    for host in LAYOUTS:
        counts = [
            Counter(Page(html).tokens) for url, html, _ in site_pages if host in url
        ]
        for token in set().union(*counts):
            vector = tuple(page_counts[token] for page_counts in counts)
            if sum(map(bool, vector)) >= 4:
                expected[host, vector].add(token)
    for row in infer_templates(
        pages(spark, [(0, url, html) for url, html, _ in site_pages])
    ).collect():
        actual[row.host, row.class_id].add(row.token)
    expected_classes = (tokens for tokens in expected.values() if len(tokens) > 1)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected_classes))


# Each layout has article lines {0} to {4} in order, optionally with comments or static headings.
ARTICLES = {
    "category": '<article class="post category-social"><h2>{0}</h2><p>{1}<p>{2}<p>{3}<p>{4}',
    "sections": """<article><h1>{0}</h1><p>{1}<section id=related-work><p>{2}</section>
        <h2 id=market-share>{3}</h2><p>{4}""",
    "parts": "<div class=t><h2>{0}</h2><p>{1}<section id=cookies><p>{2}<p>{3}<p>{4}</section>",
    "lead": "<article><header><h1>{0}</h1><p>{1}</header><p>{2}<p>{3}<p>{4}",
    "recipe": """<article><h1>{0}</h1><p>{1}<h2>Ingredients</h2><ul><li>{2}<li>{3}</ul>
        <h2>Method</h2><p>{4}<h2>Share this</h2><p>Tell your friends!""",
    "named": "<article><h1>{0}</h1><p>{1}<p>{2}<p>{3}<p>{4}<div id=userComments>{named}",
    "beside": "<div class=t><h1>{0}</h1><p>{1}<p>{2}<p>{3}<p>{4}</div><div id=userComments>{named}",
    "nameless": "<div class=t><h1>{0}</h1><p>{1}<p>{2}<p>{3}<p>{4}<h2>Talk</h2><div id=u>{records}",
}


def test_extracts_full_articles_without_comments_regardless_of_element_names(spark):
    rows, expected = [], {}
    for host, layout in ARTICLES.items():
        for page_index in range(8):
            lines = [
                random_text(f"{host} {page_index} {n}", 20 if n else 5)
                for n in range(5)
            ]
            comments = [
                random_text(f"reader {page_index} {n}", 90)
                for n in range(page_index % 4 * 3)
            ]
            labeled_comments = "".join(
                f"<div class=commentBody><p>{text}</div>" for text in comments
            )
            unlabeled_comments = "".join(
                f"<div class=v><div>{text[:9]}</div><p>{text}</div>"
                for text in comments
            )
            body = layout.format(
                *lines, named=labeled_comments, records=unlabeled_comments
            )
            rows.append(
                (
                    page_index,
                    f"//{host}.test/{page_index}",
                    f"<div><h1>Site</h1></div>{body}",
                )
            )
            if host == "recipe":
                lines[2:] = ["Ingredients", *lines[2:4], "Method", lines[4]]
            expected[rows[-1][1]] = "\n".join(lines)
    assert (
        dict(extract_main_text(pages(spark, rows)).select("url", "text").collect())
        == expected
    )


def test_page_without_article_has_no_text(spark):
    def make_html(page_index, article):
        return f"<div class=ad>{random_text(page_index, 9)}</div>{article}<footer>{page_index}</footer>"

    articles = [
        "",
        *(f"<article>{random_text(f'a{n}', 9 * n)}</article>" for n in range(7)),
    ]
    rows = [
        (n, "//empty.test", make_html(n, article)) for n, article in enumerate(articles)
    ]
    result_df = extract_main_text(
        pages(spark, [*rows, (8, "//lone.test", make_html(8, ""))])
    )
    assert sorted(row.page_id for row in result_df.collect() if not row.text) == [
        0,
        1,
        8,
    ]


def test_template_keeps_only_ordered_classes_and_records_nesting(spark):
    def make_html(page_index):
        items = "".join(
            f"<li><h2>Price</h2>{page_index}.{n}</li>"
            for n in range(1 + page_index % 3)
        )
        unordered_block = "<p>Wanders</p>"
        return f"{unordered_block * (page_index % 2)}<h1>Shop</h1><ul>{items}</ul>{unordered_block * (1 - page_index % 2)}"

    pages_df = pages(
        spark, [(n, f"http://user@Shop.test:80/{n}", make_html(n)) for n in range(8)]
    )
    template = {row.token: row for row in infer_templates(pages_df).collect()}
    page = Page(make_html(0))
    tokens = {block.text: block.token for block in page.blocks}
    roles = {element.tag: element.role for element in page.elements}
    assert {row.host for row in template.values()} == {"shop.test"}
    text_tokens = {token for token, row in template.items() if row.kind == TEXT}
    assert text_tokens == {tokens["Shop"], tokens["Price"]}
    assert template[tokens["Shop"]].class_id == template[roles["ul"]].class_id
    assert template[tokens["Price"]].class_id == template[roles["li"]].class_id
    assert template[roles["li"]].after == roles["ul"]


def test_template_drops_less_frequent_of_two_interleaved_classes(spark):
    def make_html(page_index):
        first_heading, second_heading = (
            ("<h2>One</h2>", "<h4>Two</h4>") if page_index < 5 else ("", "")
        )
        return (
            f"<h1>Always</h1>{first_heading}<h3>there</h3>{second_heading}{page_index}"
        )

    pages_df = pages(spark, [(n, "//cross.test", make_html(n)) for n in range(8)])
    template_tokens = {row.token for row in infer_templates(pages_df).collect()}
    template_texts = [
        block.text
        for block in Page(make_html(0)).blocks
        if block.token in template_tokens
    ]
    assert template_texts == ["Always", "there"]


def test_lines_repeated_across_articles_are_not_treated_as_boilerplate(spark):
    def make_html(page_index, *lines):
        body = "".join(f"<p>{line}" for line in lines)
        return f"<div class=ad>{page_index}</div><article>{body}</article>"

    articles = {
        f"//shared.test/{n}": ["Often said."] * (n < 6) + [random_text(n, 9)]
        for n in range(9)
    }
    articles |= {f"//copies.test/{n}": ["The one", "article."] for n in range(6)}
    pages_df = pages(
        spark,
        [(n, url, make_html(n, *articles[url])) for n, url in enumerate(articles)],
    )
    texts = dict(extract_main_text(pages_df).select("url", "text").collect())
    assert texts == {url: "\n".join(lines) for url, lines in articles.items()}


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("plain &amp;lt; 1 < 2 &#x20BB7;&nbsp;&eacute;", "plain &lt; 1 < 2 𠮷 é"),
        ("<P title='a>b'>o<B>ne\n\t two<br>three<p>four<p cla", "one two\nthree\nfour"),
        ("<title>t</title><script>'</p><p>x'</script><!-- <p>y --><p>z<!-- cut", "z"),
        (
            "<p>a<span hidden>b<span>c</span>d</span>e<button>f</button><p hidden>g",
            "ae",
        ),
        ("<ul><li>a<ul><li>b</ul>c<li>d</ul>", "a\nb\nc\nd"),
        (
            "<div class=x><div>one</div><div>two</div></div><div class=y>side</div>",
            "one\ntwo",
        ),
        ("<div class=x>first</div><div class=y>later</div>", "first"),
        (
            "<h1>Title</h1><div class=x><p>Long enough<p>text</div><div class=y>no</div>",
            None,
        ),
        (
            """<header><h1>Site</h1></header><div class="page has-sidebar"><nav>Menu</nav><article>
            <header><h1>Title</h1>By someone</header><div class=x><p>Long enough</p><form>Ask</form>
            <ul><li><a href=/>More</a></ul><div class=ad-slot>Buy</div></div><p>text</p>
            <section id=comments><article>A much longer comment than all that</article></section>
            </article><aside>Side</aside></div><footer>Foot</footer>""",
            None,
        ),
    ],
)
def test_extraction_without_template_falls_back_to_page_markup(html, text):
    assert extract_article_text(Page(html), {}) == (text or "Title\nLong enough\ntext")


def test_returns_text_for_every_edge_case_page(spark):
    long_text = "\n".join(random_text(n, 5) for n in range(20_000))
    rows = [
        (1, None, None, ""),
        (None, "no address", "", ""),
        (2, None, "<p>twice", "twice"),
        (2, None, "<p>twice", "twice"),
        (3, "//deep.test", "<blockquote>" * 5000 + "deep" + "</div>" * 5000, "deep"),
        (4, "//long.test", long_text.replace("\n", "<p>"), long_text),
    ]
    pages_df = with_conflicting_columns(
        pages(spark, [row[:3] for row in rows])
    ).selectExpr("*", "1 text")
    result_df = extract_main_text(pages_df).select(
        "page_id", "url", "html", "text", "host", "_template"
    )
    assert sorted_tuples(result_df.collect()) == sorted_tuples(
        (*row, "mine", "mine") for row in rows
    )
