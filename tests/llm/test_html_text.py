from framelabels.llm.html_text import extract, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p>";</script></head>
<body class="nav-open"><nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="cookie-notice"><p>We use cookies.</p></div>
{0}<aside>More</aside><div id="comments"><p>First comment, which is rather long and written by a reader.</p></div>
<form><p>Subscribe</p></form><footer>&copy; site</footer></body></html>"""
STORY = "<h1>Title &amp; more</h1><p><b>One long   paragraph of the story<br>goes\non.<p>No.</p><p>A second long paragraph of it.</p>"
TEXT = "Title & more\nOne long paragraph of the story goes on.\nNo.\nA second long paragraph of it."


def test_finds_the_article_in_several_layouts():
    for around in ("<article>{}</article>", "<div class='post'>{}</div>", "<main><section>{}</section></main>", "{}"):
        assert main_text(PAGE.format(around.format(STORY))) == TEXT, around


def test_boilerplate_inside_the_article_goes():
    inner = STORY + "<div class='share'>Share this</div><div class='related'><p>Other stories</p></div>"
    assert main_text(PAGE.format(f"<article>{inner}</article>")) == TEXT


def test_text_beside_an_inner_element_stays():
    long = "<p>" + "A long paragraph in the middle of the story. " * 8 + "</p>"
    page = f"<div><h1>The heading</h1><p>An introduction of one sentence.</p><div>{long * 3}</div><p>A closing sentence.</p></div>"
    lines = main_text(PAGE.format(page)).split("\n")
    assert len(lines) == 6 and lines[:2] == ["The heading", "An introduction of one sentence."] and lines[-1] == "A closing sentence."


def test_wrappers_named_like_asides_keep_the_article():
    comments = "<div class='comments'><p>" + "A reader's long answer. " * 5 + "</p></div>"
    for name in ("page has-sidebar", "post no-comments", "widget", "search-page"):
        for around in ("<article>{}</article>", "<main>{}</main>", "<div>{}</div>"):
            assert main_text(f"<body><div class='{name}'>{around.format(STORY)}</div><div class='ad'>Buy</div></body>") == TEXT, (name, around)
        assert main_text(f"<body><div class='{name}'><article>{STORY}</article>{comments}</div></body>") == TEXT, name


def test_pages_whose_tags_tell_nothing():
    menu, legal = "<a href='/'>Home</a> <a href='/n'>News</a> <a href='/s'>Sport</a>", "Copyright 2024 Example Press"
    heading, rest = STORY.split("</h1>")
    layouts = {
        "blocks": f"<div>{menu}</div><div>{STORY}</div><div>{legal}</div>",
        "unlinked menu": f"<div>Home News Sport</div><div>{STORY}</div><div>Example Press</div>",
        "table": f"<table><tr><td>{menu}</td></tr><tr><td>{menu}</td><td>{STORY}</td></tr><tr><td>{legal}</td></tr></table>",
        "no blocks": f"<p>{menu}</p>{STORY}<p>{legal}</p>",
        "heading apart": f"<div>{menu}</div><div>{heading}</h1></div><div>{rest}</div><div>{legal}</div>",
    }
    assert {name: main_text(f"<body>{page}</body>") for name, page in layouts.items()} == dict.fromkeys(layouts, TEXT)


def test_links_and_tables_at_the_end_of_a_story_stay():
    end = "<table><tr><td>Height<td>2 m</table><p><a href='/r'>The full report</a></p>"
    page = f"<body><div><a href='/'>Home</a></div><div>{STORY}{end}</div><div>&copy; site</div></body>"
    assert main_text(page) == f"{TEXT}\nHeight\n2 m\nThe full report"


def test_deeply_nested_pages():
    assert main_text("<div>word " * 20000) == "\n".join(["word"] * 20000)


def test_text_before_an_inline_aside_stays():
    assert main_text("<article><p>One <span class='share'>Share</span>line <span hidden>x</span>of text.</p></article>") == "One line of text."


def test_lists_tables_and_truncated_pages():
    assert main_text("<article><ul><li>one<li>two</ul><table><tr><td>a<td>b</table>") == "one\ntwo\na\nb"
    assert main_text("<article><p>cut in the midd") == "cut in the midd"


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "plain words"), (4, "<p>"), (5, "<article>" + "<p>line</p>" * 20000), (6, "<b></p></b>x &lt;b&gt;")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    found = {r.page_id: r.text for r in extract(pages).collect()}
    assert found == {1: "", 2: "", 3: "plain words", 4: "", 5: "\n".join(["line"] * 20000), 6: "x <b>"}
    assert extract(pages.limit(0)).collect() == []
    clash = spark.createDataFrame([("<p>new</p>", "old", 7)], "html string, text string, tags int")
    assert [tuple(r) for r in extract(clash).collect()] == [("<p>new</p>", "new", 7)]
