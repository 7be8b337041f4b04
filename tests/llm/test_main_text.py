"""Main text of small pages written for the test."""

from time import process_time

from skuforge.llm.main_text import extract_main_text, main_text

SENTENCE = "This line of the article is long enough to count as running text."


def page(body):
    return f"<html><head><title>Shop</title><style>p {{}}</style></head><body>{body}</body></html>"


def test_article_without_its_surroundings():
    html = page(
        "<nav><ul><li><a href='/'>Home</a></li><li><a href='/b'>Books</a></li></ul></nav>"
        f"<article><h1>A &amp; B</h1><p>{SENTENCE}</p><script>var x = '<p>no</p>';</script>"
        f"<p>Second\n  <b>paragraph</b>&nbsp;here. {SENTENCE}</p></article>"
        "<aside>Advert</aside><div class='comments'><p>I liked this article a lot, thank you for it.</p></div>"
        "<form><input><p>Subscribe to our letter</p></form><footer>&copy; Shop</footer>"
    )
    assert main_text(html) == f"A & B\n{SENTENCE}\nSecond paragraph here. {SENTENCE}"


def test_short_lines_and_links_of_the_article_stay():
    menu = "<div><a href='/'>Home</a></div>"
    items = "".join(f"<li>No {i}</li>" for i in range(9))
    body = f"<h1>Hi</h1><p>By A.</p><p>Now.</p><p>{SENTENCE}</p><p>{SENTENCE}</p><ul>{items}</ul><p>Of.</p><p><a href='/s'>Source</a></p>"
    whole = ["Hi", "By A.", "Now.", SENTENCE, SENTENCE, *(f"No {i}" for i in range(9)), "Of.", "Source"]
    for name in ("article", "main", "div", "section"):
        assert main_text(page(f"{menu}<{name}>{body}</{name}>{menu}")).split("\n") == whole
    assert main_text(page(f"{menu}{body}{menu}")).split("\n") == whole[:-1]
    assert main_text(page(f"{menu}<main><h1>Top</h1><article>{body}</article>{menu}</main>")).split("\n") == ["Top", *whole]


def test_blocks_around_the_article_are_opened():
    body = f"<h1>Hi</h1><p>{SENTENCE}</p><p>{SENTENCE}</p>"
    beside = f"<div class='sidebar'><p>Our offers of the week, all in one place for you.</p></div><div class='related'><article><p>{SENTENCE}</p></article></div>"
    whole = ["Hi", SENTENCE, SENTENCE]
    for around in ("div class='page has-sidebar'", "div class='post comments-open'", "div class='layout sidebar'", "form action='/'", "div id='widget'"):
        for inside in (f"<article>{body}</article>", f"<main>{body}</main>", f"<div>{body}</div>"):
            assert main_text(page(f"<{around}>{inside}{beside}</{around.split()[0]}>")).split("\n") == whole
    posts = "".join(f"<div class='post comments-open'><article><p>{SENTENCE}</p></article></div>" for _ in range(4))
    assert main_text(page(posts)).split("\n") == [SENTENCE] * 4
    comments = f"<div class='comments'><p>{SENTENCE * 9}</p></div>"
    assert main_text(page(f"<article><p>Short news.</p></article>{comments}")) == "Short news."
    assert main_text(page(f"<div class='banner'><p>{SENTENCE * 9}</p></div><div class='layout sidebar'><main><p>Short news.</p></main></div>")) == "Short news."


def test_notices_forms_and_comments_go_however_long():
    # Made-up notices and comments, longer than the article.
    extra = f"<p>{SENTENCE * 9}</p>"
    article = f"<h1>Hi</h1><p>{SENTENCE}</p>"
    for part in ("div class='comments'", "section id='respond'", "div class='cookie-notice'", "form action='/'", "div class='newsletter'", "div class='ad'"):
        block = f"<{part}>{extra}</{part.split()[0]}>"
        for html in (f"<article>{article}{block}</article>", f"<main>{block}{article}</main>", f"<div>{article}</div>{block}", f"{block}<div>{article}</div>"):
            assert main_text(page(html)).split("\n") == ["Hi", SENTENCE], html
        replies = f"<{part}><article>{extra}</article></{part.split()[0]}>"
        assert main_text(page(f"<article>{article}{replies}</article>")).split("\n") == ["Hi", SENTENCE]


def test_long_pages_of_broken_markup_take_no_more_time_for_their_length():
    deep = "<li><ul>" + "<div>" * 60_000 + "<li></li>" * 60_000
    for html in ("<p class='" * 100_000, '<p class="' * 100_001, "<!x" * 300_000, "<p " * 300_000, "<script " * 100_000, "<p class=" + "class=" * 150_000 + ">", "<div>" * 200_000, deep):
        begin = process_time()
        main_text(html)
        assert process_time() - begin < 5, html[:20]


def test_odd_pages(spark):
    rows = [(1, "u", None, "x"), (2, "u", "", "x"), (3, None, "<p>", "x"), (4, "u", "no markup at all", "x"), (5, "u", page("<p>" + "word " * 50_000), "x"), (5, "u", page("<nav>only</nav>"), "x")]
    got = sorted((r.page_id, r.text.split(), r.n_chars) for r in extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")).collect())
    assert got == [(1, [], 0), (2, [], 0), (3, [], 0), (4, "no markup at all".split(), 16), (5, [], 0), (5, ["word"] * 50_000, 249_999)]
    assert extract_main_text(spark.createDataFrame([], "page_id bigint, url string, html string")).collect() == []
