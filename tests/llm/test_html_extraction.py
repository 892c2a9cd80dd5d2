import html
import random
import re
from functools import cache
from os.path import commonprefix

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from tankbook.llm import html_extraction, queries
from tankbook.llm.alignment import longest_common_subsequence
from tankbook.llm.html_extraction import extract_main_text
from tankbook.llm.html_lines import extract_visible_lines
from tests.comparing import assert_same_rows
from tests.llm.corpora import create_df, generate_text

PAGE_SCHEMA = pa.schema({"page_id": "int64", "url": "string", "html": "string"})

# Synthetic HTML pages mapped to their expected text. Some are deliberately malformed.
MARKUP_CASES = {
    "<p>One &amp;\n two&#33;<p><b>Un<i>closed<br>bold<p> </p>": "One & two!\n\nUnclosed bold",
    '<title>T</title><script>x="</p>"</script><STYLE>p{}</STYLE><!-- <p>no -->a < b': "a < b",
    '<p title="a > b">Quoted</p><p>Cut off <a href="': "Quoted\n\nCut off",
    "<header>Site</header><nav>Menu</nav><p>Text</p><aside>Side</aside><footer>End": "Text",
    "<ul><li><a href=/>Home</a> |<li><a href=/a>About</a></ul>See <a>this</a>": "See this",
    "Stray<main>Lead<article><header><h1>Title</h1>By me</header>Body</article>": "Title\n\nBody",
    "<h1>Title</h1>Advert<article>Body<article>A comment</article></article>": "Title\n\nBody",
    '<article>A<div class="ad-slot">Buy</div>B <button>Like</button>C<form>Mail</form>': "A\n\nB C",
    '<div class="has-sidebar read">Text<p hidden>No</p><div id="comments"><p>Me too</div>': "Text",
    "<table><tr><td class=menu>Menu<td>Cell<td>Next</table>": "Cell\n\nNext",
    "<article><p><a href=/>A link alone</a><p>&lt;b&gt; &amp;amp;": "A link alone\n\n<b> &amp;",
    'Stray<article class="post comments-open"><h1>Title</h1><p>Body</article>': "Title\n\nBody",
    '<div class="content-sidebar-wrap"><article>Body</article><div class=sidebar>Side': "Body",
    '<div class="content-sidebar-wrap"><h2>Title</h2><p>Body<div class=sidebar>': "Title\n\nBody",
    "<form><nav>Menu</nav><p>Body<div class=ad>Buy this and that</div></form>": "Body",
    '<form><label>Name</label></form><div class="ad"><p>Buy</div>': "",
    '<article><section id="market-share">A</section><h2 id="social-history">B</h2>': "A\n\nB",
    "<article><header><h1>Title</h1><p>Lead</header>Body</article>": "Title\n\nLead\n\nBody",
    "<main><h1>Title</h1><p>The body</main><article>Teaser</article>": "Title\n\nThe body",
    "<article><h1>Title</h1>The body</article><article>Teaser</article>": "Title\n\nThe body",
    '<h1>T</h1><p>Body<div id="comments"><article>A long reply</article></div>': "T\n\nBody",
    "<div>" * 20_000 + "Deep": "Deep",
    "": "",
    None: "",
}


def render_page(*paragraphs):
    """Render a page with no markup that distinguishes its content from boilerplate."""
    lines = [
        "Welcome to our site",
        "Today's offers",
        *paragraphs,
        "We use biscuits",
        "Imprint",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


def assert_extracted_text(spark, cases):
    """Assert that extraction returns the expected text for each ``(url, html, text)`` case."""
    rows = [
        dict(zip(["url", "html", "text"], case), page_id=n)
        for n, case in enumerate(cases)
    ]
    rows += [rows[0], rows[0] | {"page_id": None}]
    extracted_df = extract_main_text(create_df(spark, rows, PAGE_SCHEMA))
    assert_same_rows(extracted_df.drop("n_shared_lines"), rows)


@given(*[st.lists(st.integers(0, 5), max_size=12)] * 2)
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        matched = (left[i] == right[j]) + lcs_length(i + 1, j + 1)
        return max(matched, lcs_length(i + 1, j), lcs_length(i, j + 1))

    positions = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert positions == sorted(set(positions)) and len(positions) == lcs_length(0, 0)
    assert all(left[i] in right_iter for i in positions)


@given(
    st.lists(
        st.sampled_from([*"<>/='\"& a", "<p", "</div>", "<!--", "<script>", "&#xD800;"])
    )
)
def test_arbitrary_markup_yields_trimmed_lines(parts):
    for line in extract_visible_lines("".join(parts)):
        assert line.text and line.text == " ".join(line.text.split())


def test_pages_without_neighbours_use_markup_heuristics(spark):
    urls = [None, "", *(f"http://host{n}.example/" for n in range(len(MARKUP_CASES)))]
    assert_extracted_text(
        spark, [(url, *case) for url, case in zip(urls, MARKUP_CASES.items())]
    )


def test_removes_unmarked_boilerplate_from_all_pages_of_large_host(spark):
    articles = [[generate_text(n, 8), generate_text(-n - 0.5, 12)] for n in range(450)]
    articles[7].insert(1, "Imprint")
    articles[8] = articles[9]
    articles[10] = generate_text("long", 20_000).split("\n")
    cases = [
        (
            f"https://Big.example:443/news/{n:03d}?x=1",
            render_page(*lines),
            "\n\n".join(lines),
        )
        for n, lines in enumerate(articles)
    ]
    single_page_text = (
        "Welcome to our site\n\nToday's offers\n\nAlone\n\nWe use biscuits\n\nImprint"
    )
    assert_extracted_text(
        spark,
        [
            *cases,
            ("http://other.example/news/001", render_page("Alone"), single_page_text),
        ],
    )


def test_compares_pages_within_same_site_section(spark):
    cases = [
        (
            f"http://a.example/{section}/{n}",
            render_page(f"All about {section}", text),
            text,
        )
        for section in ("cars", "food", "sport")
        for n in range(5)
        for text in [generate_text(f"{section}{n}", 10)]
    ]
    assert_extracted_text(spark, cases)


def test_removes_article_lines_only_if_shared_by_all_neighbours(spark):
    texts = [
        [generate_text(n, 10), *["A famous quotation"] * (n % 3 > 0)] for n in range(12)
    ]
    pages = [f"<article><p>{'<p>'.join(lines)}<p>Tell your friends" for lines in texts]
    urls = [f"http://a.example/{n:02d}" for n in range(12)]
    assert_extracted_text(spark, list(zip(urls, pages, map("\n\n".join, texts))))


def with_filler_articles(host, cases):
    """Build a host's cases from ``(path, html, text)`` tuples, plus fillers that sort before and after."""
    paths = [f"/{prefix}{n}" for prefix in "az" for n in range(4)]
    fillers = [
        (path, render_page(generate_text(path, 10)), generate_text(path, 10))
        for path in paths
    ]
    return [
        (f"http://{host}.example{path}", *case) for path, *case in [*cases, *fillers]
    ]


def make_near_duplicate(n):
    lines = ["A headline", generate_text("story", 30), f"Read {n} times"]
    return render_page(f"<h1>{lines[0]}</h1>", *lines[1:]), "\n\n".join(lines)


def test_removes_boilerplate_from_long_runs_of_duplicates(spark, monkeypatch):
    monkeypatch.setattr(html_extraction, "_far_verdicts", None)
    article_text = generate_text("story", 30)
    duplicates_by_host = {
        "refetched": [("/m", render_page(article_text), article_text)] * 40,
        "tagged": [
            (f"/m?utm_source={n}", render_page(article_text), article_text)
            for n in range(40)
        ],
        "rewritten": [
            ("/m", render_page(generate_text(n, 10)), generate_text(n, 10))
            for n in range(450)
        ],
        "counted": [
            (f"/m?utm_source={n}", *make_near_duplicate(n)) for n in range(450)
        ],
    }
    assert_extracted_text(
        spark,
        [
            case
            for host, duplicates in duplicates_by_host.items()
            for case in with_filler_articles(host, duplicates)
        ],
    )


def test_neighbour_search_skips_near_duplicates_across_entire_host(spark, monkeypatch):
    monkeypatch.setattr(html_extraction, "_PAGES_PER_BLOCK", 6)
    cases = [(f"http://a.example/m?{n}", *make_near_duplicate(n)) for n in range(80)]
    cases.append(
        (
            "http://a.example/z",
            render_page("The only other page"),
            "The only other page",
        )
    )
    for n in range(30):
        page, _ = make_near_duplicate(n)
        full_text = "\n\n".join(line.text for line in extract_visible_lines(page))
        cases.append((f"http://only-copies.example/m?{n}", page, full_text))
    article_text = generate_text("quoted", 30)
    cases += [
        (f"http://q.example/m{n}", render_page(article_text, f"#{n}"), f"#{n}")
        for n in range(60)
    ]
    cases += [
        (f"http://q.example/{p}", render_page(t), t)
        for p, t in [("a", article_text), ("z", "Other")]
    ]
    assert_extracted_text(spark, cases)


def test_boilerplate_removal_matches_brute_force_reference(spark):
    rng = random.Random(5)
    line_pool = [generate_text(n, 4) for n in range(12)]
    paths = sorted({"/" + "".join(rng.choices("ab/", k=6)) for _ in range(260)})
    pages = [
        [line for line in line_pool if rng.random() < 0.45] + [generate_text(p, 9)]
        for p in paths
    ]

    def get_expected_text(i):
        def distance(j):
            return -len(commonprefix([paths[i], paths[j]])), abs(j - i), j

        neighbours = sorted(set(range(len(paths))) - {i}, key=distance)[:6]
        content_lines = [
            line for line in pages[i] if sum(line in pages[n] for n in neighbours) < 3
        ]
        return "\n\n".join(content_lines)

    urls = [f"http://a.example{path}" for path in paths]
    assert_extracted_text(
        spark,
        [
            (url, render_page(*pages[i]), get_expected_text(i))
            for i, url in enumerate(urls)
        ],
    )


def test_empty_table_yields_no_articles(spark):
    assert extract_main_text(create_df(spark, [], PAGE_SCHEMA)).count() == 0


def test_query_extracts_article_from_each_sample_page(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.append(page | {"text": text, "n_chars": len(text)})
    assert_same_rows(
        queries.page_articles(spark, sample_dir).drop("n_shared_lines"), expected
    )
