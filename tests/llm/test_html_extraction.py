"""All sites, articles and reader comments in these tests are synthetic."""

import random
from functools import reduce

import pytest

from gantrywatch.llm.html_extraction import extract_main_text, infer_wrappers
from gantrywatch.llm.html_labels import unnamed
from gantrywatch.llm.html_tokens import Text, tokenize
from gantrywatch.llm.wrappers import (
    GROUP,
    Part,
    align,
    build_page_expression,
    from_json,
    merged,
)
from tests.llm.corpora import documents, prose
from tests.rows import sort_rows, listed

PAGES_SCHEMA = "page_id bigint, url string, html string"

# HTML template for each site. The expected article text is the title plus the paragraphs.
SITES = {
    "semantic": """<html><head><title>{title}</title><script>var end = "</p>";</script></head><body>
        <header><h1>Site</h1><p>{teaser}</p></header><nav>{menu}</nav><div class="ad">{teaser}</div>
        <main><article><h1>{title}</h1>{paragraphs}<div class="shareBar">{teaser}</div><form>{teaser}</form></article>
        <section id="comments">{comments}</section></main><aside>{teaser}</aside><footer>{teaser}</footer>""",
    "coded": """<div class="q1x">{menu}</div><div class="zk">{notice}</div><div class="wr has-sidebar"><div class="tt">
        <h1>{title}</h1>{paragraphs}<p>{last}<div class="vv">{notice}</div><ul class="mm">{menu}</ul></div>
        <div class="cc">{comments}</div></div><div class="ff">{teaser}</div>""",
    "bare": """<div>{menu}</div><div><h1>{title}</h1><div>{paragraphs}</div></div><div>{comments}</div>
        <div><p>{notice}</p></div>""",
    "numbered": """<div class="c1">{menu}</div><div class="c2"><h1>{title}</h1>{paragraphs}</div>
        <div class="c3"><ul><li>{teaser} {teaser} {teaser}<li>{notice}<li>{notice} {notice} {teaser}</ul></div>""",
    "one-form": """<form><div id="page" class="with-sidebar"><h2>{title}</h2><section>{paragraphs}</section>
        <div class="promo">{teaser}</div><section><p>{last}</section></div><div id="footer">{teaser}</div></form>""",
    "flat": "<div>{menu}</div><h1>{title}</h1>{paragraphs}<ul><li>{last}</ul><div>{comments}</div><div>{notice}</div>",
    "tables": "<table><tr><td>{menu}<td><h2>{title}</h2>{paragraphs}<tr><td>{notice}</table>",
    "comment-element": """<main><div class="post"><h1>{title}</h1>{paragraphs}</div>
        <section><h3>Readers say</h3><article><b>Name</b><p>{teaser}</p></article></section></main>""",
    "teaser-element": """<div class="col"><article><h3><a href="/more">More</a></h3><p>{teaser}</p></article></div>
        <div class="entry"><h1>{title}</h1>{paragraphs}<div><article><p>{teaser}</p></article></div></div>""",
    "inner-comments": "<article><h1>{title}</h1>{paragraphs}<section><h2>Your say</h2>{comments}</section></article>",
    "inline-clutter": """<article><h1>{title}</h1><div role="alert">{teaser}</div><video>{teaser}</video>{paragraphs}
        <ins class="ad"><div>{teaser}</div><div>{teaser}</div></ins><p>{last}<span hidden>{teaser}</span></article>""",
    "main-header": """<main><header><h1>Site</h1></header><div><header><h1>{title}</h1><p>{teaser}</header>
        {paragraphs}</div></main><footer>{teaser}</footer>""",
    "post-header": """<div class="site-header"><h1>Site</h1></div><div class="post"><div class="post-header">
        <h1>{title}</h1></div><div class="post-body">{paragraphs}</div></div><div class="comments">{comments}</div>""",
    "state-names": """<article class="post comments-open tag-ads"><h2>{title}</h2>{paragraphs}</article>
        <div id="comments">{comments}</div>""",
    "heading-anchor": "<article><h1>{title}</h1><h2 id='market-share'>{lead}</h2>{paragraphs}</article>",
    "related-work": """<article><h1>{title}</h1>{paragraphs}<section id="related-work"><p>{last}</p></section>
        <div class="related-reading"><ul>{menu}</ul></div><div class="quick-share">{teaser}</div></article>""",
    "chapters": """<article><h1>{title}</h1><section id="method"><h2>{lead}</h2>{paragraphs}</section>
        <section id="discussion"><h2>{middle}</h2><p>{last}</p></section>
        <section id="comments"><h2>Your say</h2>{comments}</section></article>""",
    "utility-class": """<div class="x"><h1>{title}</h1>{paragraphs}<div class="overflow-hidden"><p>{last}</p></div>
        <div class="wide hidden"><p>{teaser}</p></div><div class="gpt-ad-300"><p>{teaser}</p></div></div>""",
    "head-row": """<article><h1>{title}</h1>{paragraphs}<table><tr class="header"><th>{middle}</th></tr>
        <tr class="odd"><td>{last}</td></tr></table></article>""",
    "lesser-title": "<article><header><h2>{title}</h2></header>{paragraphs}</article><footer>{teaser}</footer>",
    "split-body": """<div class="page"><div class="one"><h1>{title}</h1>{paragraphs}</div><div class="ad">{teaser}</div>
        <div class="two"><p>{middle}</p><p>{last}</p></div><div class="three"><p>{teaser}</p></div></div>""",
    "twin-bodies": """<div class="head"><h1>{title}</h1></div><div class="body">{paragraphs}</div><div>{notice}</div>
        <div class="body"><p>{last}</p></div><div>{comments}</div>""",
    "sibling-parts": """<div>{menu}</div><div><div class="a"><h1>{title}</h1></div><div class="b">{lead}</div>
        <div class="c">{paragraphs}</div></div><div class="d">{teaser}</div>""",
    "no-headings": """<div class="m">{teaser}</div><div class="w"><div class="a">{title}</div>
        <div class="b"><p>{lead}</p></div><div class="c">{paragraphs}</div></div>""",
    "linked-lead": "<article><h1>{title}</h1><p class='lead'><a href='/x'>{lead}</a></p>{paragraphs}</article>",
    "plain-thoughts": "<article><h1>{title}</h1>{paragraphs}<h3>{count} thoughts</h3><ol>{thoughts}</ol></article>",
    "signed-thoughts": """<div><h1>{title}</h1>{paragraphs}<ol><li>{last}</li></ol>
        <div><h3>{count} thoughts on {title}</h3><ol>{signed_thoughts}</ol></div></div>""",
    "side-column": """<div class="row"><div class="a"><h1>{title}</h1>{paragraphs}</div>
        <div class="b"><p>{teaser}</p><p>{teaser} {teaser}</p></div></div>""",
    "own-names": """<div class="{slug}"><div id="{slug}"><h1>{title}</h1>{paragraphs}<div>{notice}</div></div>
        <div class="c{slug}">{comments}</div></div>""",
    "body-sections": """<nav>{menu}</nav><section class="intro"><h1>{title}</h1>{paragraphs}</section>
        <section class="more"><h2>{middle}</h2><p>{last}</p></section><section><h2>Your say</h2>{comments}</section>""",
    "main-halves": """<main><div class="one"><h1>{title}</h1>{paragraphs}</div>
        <div class="two"><p>{middle}</p><p>{last}</p></div></main><div class="three"><p>{teaser}</p></div>""",
    "closing-paragraph": """<div class="post"><div class="body"><h1>{title}</h1>{paragraphs}</div><p>{middle}</p>
        <p class="small">{notice}</p></div><footer>{teaser}</footer>""",
    "encyclopedia": """<div id="nav">{menu}</div><div id="content"><h1>{title}</h1><div><div id="sub">{notice}</div>
        <div class="output"><p>{lead}</p><div class="toc"><ul>{menu}</ul></div>{paragraphs}
        <dl><dt>{middle}</dt><dd>{last}</dd></dl></div></div></div><div id="footer">{teaser}</div>""",
}

# Elements that can appear between the two halves of an article body.
INSERTS = {
    "picture": "<figure><img src='a.png'></figure>",
    "empty-advert": "<div><div class='ad'><script>show()</script></div></div>",
    "aside": "<aside>{teaser}</aside>",
    "form": "<form><label>{notice}</label></form>",
}
SITES |= {
    f"split-by-{name}": SITES["split-body"].replace(
        '<div class="ad">{teaser}</div>', insert
    )
    for name, insert in INSERTS.items()
}

BLOCKS = (
    "<p>{}</p>",
    "<h2>{}</h2>",
    "<ul><li>{}</li></ul>",
    "<blockquote>{}</blockquote>",
)


def generate_site_pages(
    site: str, count: int = 8, blocks: int = 1, markups: tuple[str, ...] = BLOCKS[:1]
):
    for page_id in range(count):
        seed = f"{site} {page_id}"
        title = prose(f"title {seed}", 4)
        last = prose(f"last {seed}", 9)
        paragraphs = [prose(f"{seed} {n}", 25) for n in range(blocks + page_id % 4)]
        rng = random.Random(seed)
        lead = prose(f"lead {seed}", 12)
        middle = prose(f"middle {seed}", 25)
        reader_comments = [
            prose(f"thought {seed} {n}", 20) for n in range(1 + page_id % 7)
        ]
        page = SITES[site].format(
            title=title,
            lead=lead,
            middle=middle,
            slug=f"x{prose(seed, 3)}".replace(" ", ""),
            count=len(reader_comments),
            thoughts="".join(f"<li>{text}</li>" for text in reader_comments),
            signed_thoughts="".join(
                f"<li><b>{text[:5]}</b><p>{text}</p></li>" for text in reader_comments
            ),
            last=last,
            paragraphs="".join(rng.choice(markups).format(text) for text in paragraphs),
            menu="".join(
                f"<li><a href='/{n}'>{prose(f'menu {seed} {n}', 2)}</a>"
                for n in range(3)
            ),
            teaser=prose(f"teaser {seed}", 8),
            notice=prose("notice", 20),
            comments="".join(
                f"<div><div>{prose(n, 1)}</div><p>{prose(f'comment {seed} {n}', 20)}</p></div>"
                for n in range(page_id)
            ),
        )
        has_field = {
            name: f"{{{name}}}" in SITES[site] for name in ("lead", "middle", "last")
        }
        article = [
            title,
            *[lead] * has_field["lead"],
            *paragraphs,
            *[middle] * has_field["middle"],
            *[last] * has_field["last"],
        ]
        yield f"https://{site}.example.org/{page_id}", page, "\n".join(article)


def find_mismatched_urls(
    spark, cases: list[tuple[str, str, str]], **options
) -> list[str]:
    """Return the URLs of pages whose extracted text differs from the expected text."""
    rows = [(page_id, url, page) for page_id, (url, page, _) in enumerate(cases)]
    texts = {
        row.page_id: row.text
        for row in extract_main_text(
            documents(spark, rows, PAGES_SCHEMA), **options
        ).collect()
    }
    return [
        url
        for page_id, (url, _, expected_text) in enumerate(cases)
        if texts[page_id] != expected_text
    ]


def induce_wrapper(*pages: str) -> str:
    return str(
        from_json(
            reduce(
                align, (build_page_expression(tokenize(page)) for page in pages)
            ).to_json()
        )
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>b</b>c &amp;&#233;&lt;p&gt;\n\t d&nbsp;</p>", ["a bc &é<p> d"]),
        ("<p>a<p>b<br>c</div></p></p>d", ["a", "b", "c", "d"]),
        (
            "<P title='>'>1 < 2<!-- <p>x --></P><STYLE>p{}</STYLE><script>'<p>x'",
            ["1 < 2"],
        ),
        ("<div>" * 5000 + "deep", ["deep"]),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;", ["\N{REPLACEMENT CHARACTER}A"]),
        (
            "<p>a <span class=ad>x<span>y</span>z</span><span>b</span></span><span hidden>x<p>c",
            ["a b", "c"],
        ),
    ],
    ids=["inline", "unbalanced", "hidden", "deep", "huge reference", "unwanted inline"],
)
def test_malformed_html_yields_balanced_token_stream(page, blocks):
    tokens = tokenize(page)
    assert [token.content for token in tokens if isinstance(token, Text)] == blocks
    assert sum(isinstance(token, str) for token in tokens) == tokens.count(None)


def test_mismatches_become_optional_and_repeated_parts():
    pages = "<h1>a</h1><p>b", "<h1>c</h1><h2>d</h2><p>e<p>f"
    assert induce_wrapper(*pages) == "<h1>#text</h1>(<h2>#text</h2>)?(<p>#text</p>)+"
    pair = "<dt>a<dd>b"
    assert (
        induce_wrapper(f"<dl>{pair}", f"<dl>{pair * 3}", "")
        == "(<dl>(<dt>#text</dt><dd>#text</dd>)+</dl>)?"
    )
    assert (
        induce_wrapper("<p class=a>x", "<p class=a>y<p class=b>z", "<p class=c>x")
        == "<p>#text</p>(<p.b>#text</p>)?"
    )
    headings = "".join(f"<h{level}>#text</h{level}>" for level in (1, 2, 3, 2, 4, 5, 6))
    assert induce_wrapper(headings * 3) == f"({headings})+"


def test_textless_element_becomes_gap_only_between_different_containers():
    picture = INSERTS["picture"]
    first = "<div class=a>x</div>"
    second = "<div class=b>y</div>"
    assert (
        induce_wrapper(first + picture * 2 + second)
        == "<div.a>#text</div>(#gap)?<div.b>#text</div>"
    )
    assert (
        induce_wrapper(picture + first + picture + first + picture)
        == "(<div.a>#text</div>)+"
    )
    assert induce_wrapper(f"<p>x{picture}<p>y") == "(<p>#text</p>)+"
    assert induce_wrapper(picture) == ""


def find_match_ends(part: Part, tokens: list, starts: set[int]) -> set[int]:
    """Reference matcher: return the end positions of all matches of ``part`` that begin at any of ``starts``."""

    def advance(positions: set[int], predicate) -> set[int]:
        return {
            pos + 1 for pos in positions if pos < len(tokens) and predicate(tokens[pos])
        }

    def match_once(positions: set[int]) -> set[int]:
        if part.is_slot:
            return advance(positions, lambda token: isinstance(token, Text))
        if part.label != GROUP:
            positions = advance(
                positions,
                lambda token: isinstance(token, str)
                and part.label in (token, unnamed(token)),
            )
        for child in part.parts if positions else ():
            positions = find_match_ends(child, tokens, positions)
        return (
            positions
            if part.label == GROUP
            else advance(positions, lambda token: token is None)
        )

    ends = new_ends = match_once(starts)
    while part.repeated and (new_ends := match_once(new_ends) - ends):
        ends = ends | new_ends
    return ends | starts if part.optional else ends


@pytest.mark.parametrize("site", SITES)
def test_wrapper_accepts_site_pages_and_rejects_unknown_layout(site):
    def accepts(page: str) -> bool:
        tokens = []
        for token in ["#page", *tokenize(page), None]:
            closes_empty_element = token is None and isinstance(tokens[-1], str)
            tokens[len(tokens) - closes_empty_element :] = (
                [] if closes_empty_element else [token]
            )
        return len(tokens) in find_match_ends(wrapper, tokens, {0})

    pages = [
        page
        for blocks in (1, 15)
        for _, page, _ in generate_site_pages(site, blocks=blocks, markups=BLOCKS)
    ]
    wrapper = merged([build_page_expression(tokenize(page)) for page in pages])
    assert all(map(accepts, pages)) and not accepts(f"<pre>foreign</pre>{pages[0]}")


def test_extracts_articles_across_site_layouts(spark):
    long_article = [prose(n, 30) for n in range(4000)]
    cases = [
        *(page for site in SITES for page in generate_site_pages(site)),
        *[
            (
                "http://copies.example.org/",
                "<nav>Home</nav><div><p>The same article</p></div>",
                "The same article",
            )
        ]
        * 5,
        (None, "<article><p>No address</p></article>", "No address"),
        (
            "http://tie.example.org/",
            "<div class=a><p>First</p></div><div class=b><p>Other</p></div>",
            "First",
        ),
        (None, None, ""),
        ("not a url", "Plain text", "Plain text"),
        ("http://semantic.example.org/empty", "", ""),
        (
            "http://semantic.example.org/none",
            "<nav>Home</nav><footer>Imprint</footer>",
            "",
        ),
        (
            "http://long.example.org/",
            "".join(f"<p>{text}" for text in long_article),
            "\n".join(long_article),
        ),
    ]
    rows = [(index // 2 or None, *case) for index, case in enumerate(cases)]
    extracted_df = extract_main_text(
        documents(spark, [row[:3] for row in rows], PAGES_SCHEMA), fan_in=2
    )
    assert listed(extracted_df) == sort_rows(
        (page_id, url, text) for page_id, url, _, text in rows
    )


@pytest.mark.parametrize(
    "markups",
    [
        BLOCKS,
        (
            *BLOCKS,
            "<div><p>{}</p></div>",
            "<ul><li>{}</ul><ul><li><a href='/more'>Read more</a></ul>",
        ),
    ],
    ids=["prose", "with containers and link lists"],
)
def test_removes_boilerplate_from_long_irregular_articles(spark, markups):
    cases = [
        page
        for site in ("flat", "inner-comments")
        for page in generate_site_pages(site, blocks=400, markups=markups)
    ]
    assert find_mismatched_urls(spark, cases) == []


def test_trailing_article_blocks_are_not_dropped_with_comments(spark):
    assert (
        find_mismatched_urls(
            spark,
            list(
                generate_site_pages(
                    "flat", blocks=30, markups=(*BLOCKS, "<div>{}</div>")
                )
            ),
        )
        == []
    )


def test_leading_subheading_is_not_treated_as_title(spark):
    assert (
        find_mismatched_urls(
            spark,
            list(
                generate_site_pages("no-headings", count=14, blocks=7, markups=BLOCKS)
            ),
        )
        == []
    )


def make_varied_page(page_id: int, extra_html: str = "") -> tuple[str, str, str]:
    """Build a page with a distinct layout by sampling 30 of the host's 100 paragraph classes."""
    class_ids = random.Random(page_id).sample(range(100), 30)
    title, *texts = (prose(f"varied {page_id} {n}", 25) for n in range(31))
    paragraphs = "".join(
        f"<p class='k{class_id}'>{text}</p>" for class_id, text in zip(class_ids, texts)
    )
    page = f"<article><h1>{title}</h1>{paragraphs}{extra_html}</article>"
    return f"https://varied.example.org/{page_id}", page, "\n".join([title, *texts])


@pytest.mark.parametrize("fan_in", [8, 256])
def test_notice_shared_by_three_of_many_varied_articles_is_boilerplate(spark, fan_in):
    notice = f"<div>{prose('notice', 12)}</div>"
    cases = [
        make_varied_page(page_id, notice * (page_id % 40 == 7))
        for page_id in range(120)
    ]
    assert find_mismatched_urls(spark, cases, fan_in=fan_in) == []


def test_keeps_shared_quotations_and_text_shared_by_only_two_articles(spark):
    cases = []
    for page_id in range(12):
        quotation = prose(f"quotation {max(page_id, 3)}", 8)
        remark = prose("remark", 8) * (page_id < 2)
        url, page, text = make_varied_page(
            page_id, f"<blockquote>{quotation}</blockquote><div>{remark}</div>"
        )
        cases.append((url, page, f"{text}\n{quotation}\n{remark}".strip()))
    assert find_mismatched_urls(spark, cases * 2) == []


def test_deep_nesting_does_not_leak_boilerplate_into_article(spark):
    title, first, last, other = (
        prose(seed, 12) for seed in ("title", "first", "last", "other")
    )
    templates = [
        "<article><h1>{title}</h1><p>{first}</p>{deep}<p>{last}</p></article>{around}<div>{other}</div>",
        "<article><h1>{title}</h1>{deep}<p>{first}</p>{around}<p>{last}</p></article>",
        "<article><h1>{title}</h1>{deep}<p>{first}</p><aside>{deep}{other}</aside><p>{last}</p></article>",
        "{deep}<form><div>{other}</div><article><h1>{title}</h1><p>{first}{deep}<p>{last}</article>{around}</form>",
    ]
    boilerplate = f"<footer>{other}</footer><aside>{other}</aside><div class='ad'>{other}</div><p class='share'>{other}</p>"
    fields = {
        "title": title,
        "first": first,
        "last": last,
        "other": other,
        "around": boilerplate,
    }
    article = f"{title}\n{first}\n{last}"
    cases = [
        (
            f"https://deep-{index}-{depth}.example.org/",
            template.format(deep="<div>" * depth, **fields),
            article,
        )
        for index, template in enumerate(templates)
        for depth in (3, 48, 70, 5000)
    ]
    assert find_mismatched_urls(spark, cases) == []


def test_extraction_is_independent_of_container_depth(spark):
    cases = [
        (url.replace("example", f"deep-{depth}"), "<div>" * depth + page, text)
        for site in ("side-column", "sibling-parts")
        for url, page, text in generate_site_pages(
            site, blocks=2, markups=("<div>" * 20 + "<p>{}</p>" + "</div>" * 20,)
        )
        for depth in (3, 60, 3000)
    ]
    assert find_mismatched_urls(spark, cases) == []


def test_paragraphs_unchanged_across_revisions_are_not_boilerplate(spark):
    title, lead, body, last = (
        prose(seed, n_words) for seed, n_words in enumerate((4, 12, 80, 10))
    )
    cases = list(generate_site_pages("linked-lead"))
    for host, heading in (
        ("linked-lead", title),
        ("only-revisions", title),
        ("untitled", ""),
    ):
        for revision in range(5):
            text = (
                f"{body} {revision}"
                if not heading
                else prose(f"revision {revision}", 60)
            )
            page = f"<article><h1>{heading}</h1><div>{lead}</div><p>{text}</p><p class=end>{last}</p></article>"
            cases.append(
                (
                    f"https://{host}.example.org/",
                    page,
                    f"{heading}\n{lead}\n{text}\n{last}".strip(),
                )
            )
    assert find_mismatched_urls(spark, cases) == []


def test_page_specific_ids_and_classes_do_not_grow_wrapper(spark):
    def make_unique_page(host: str, page_id: int) -> tuple[str, str, str]:
        suffix = "".join("abcdefghij"[int(digit)] for digit in str(page_id))
        texts = [f"Title {page_id}", f"Text {page_id}"]
        page = f"<nav>Home</nav><article id=x{suffix}><h1 class=y{suffix}>{texts[0]}</h1><p class=z{suffix}>{texts[1]}"
        return (
            f"https://{host}.example.org/{page_id}",
            f"{page}<div>The same notice</div></article>",
            "\n".join(texts),
        )

    cases = [
        make_unique_page(host, n)
        for host, n_pages in (("few", 250), ("many", 16_000))
        for n in range(n_pages)
    ]
    pages_df = documents(
        spark,
        [(page_id, *case[:2]) for page_id, case in enumerate(cases)],
        PAGES_SCHEMA,
    )
    few_wrapper, many_wrapper = (
        str(from_json(expression)) for _, expression in listed(infer_wrappers(pages_df))
    )
    assert (
        few_wrapper
        == many_wrapper
        == "<nav>#text</nav><article><h1>#text</h1><p>#text</p><div>#text</div></article>"
    )
    assert find_mismatched_urls(spark, cases) == []


def test_host_wrapper_distinguishes_constant_and_variable_text(spark):
    rows = [
        (n, f"https://User@Example.org:80/{n}", "<h2>Site</h2>" + f"<p>article {n}" * n)
        for n in (1, 2)
    ]
    [(host, expression)] = listed(infer_wrappers(documents(spark, rows, PAGES_SCHEMA)))
    wrapper = from_json(expression)
    assert (host, str(wrapper)) == ("example.org", "<h2>#text</h2>(<p>#text</p>)+")
    assert [slot.usage.constant is not None for slot in wrapper.slots()] == [
        True,
        False,
    ]


def test_empty_input(spark):
    assert not extract_main_text(documents(spark, [], PAGES_SCHEMA)).collect()
