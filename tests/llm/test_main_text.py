from billweave.llm.main_text import extract_main_text, main_text

ARTICLE = "<h1>Title &amp; more</h1><p>First <b>bo</b>ld\n  line.<br>Second&nbsp;line<p>Third"


def test_marked_article_without_what_surrounds_it():
    page = f"""<!DOCTYPE html><html><head><title>t</title><script>var a="</p>";</script></head><body>
    <nav><a href="/">Home page</a></nav><div class="cookie-notice">We use cookies on this long page</div>
    <article>{ARTICLE}<div class="ad">Buy now</div><p>Last.<section id="comments"><p>First!</p></section></article>
    <aside>Related reading</aside><form>Name <input></form><footer>&copy; us</footer></body></html>"""
    assert main_text(page) == "Title & more First bold line. Second line Third Last."


def test_unmarked_page_takes_the_densest_stretch():
    text = "A long paragraph of the story, with many words in it. " * 4
    page = f"<body><div><a>Start</a></div><div></div><div><p>{text}<p>{text}</div><div></div><div></div><div>Imprint</div></body>"
    assert main_text(page) == " ".join((text * 2).split())


def test_names_that_only_contain_a_mark_keep_their_text():
    text = " ".join(("A long paragraph of the story, with many words in it. " * 4).split())
    page = f"""<body><div class="site-header">Home</div><div class="content with-sidebar"><section id="search-trees"><p>{text}</p></section>
    <div class="ad-slot">{text}</div></div><div class="cookie_notice">{text}</div></body>"""
    assert main_text(page) == text


def test_missing_end_tags_of_notices_do_not_hide_the_rest():
    text = " ".join(("A long paragraph of the story, with many words in it. " * 4).split())
    assert main_text(f'<article><p class="notice">We moved.<p>{text}<div>{text}</div></article>') == f"{text} {text}"
    assert main_text(f'<article><p>{text}<ul><li class="ad">Buy now<li>{text}</ul><p>The end.</article>') == f"{text} {text} The end."
    page = f'<article><table><tr><td class="ad">Buy <ul><li>now</ul> or later<td>{text}<tr><td>{text}</table></article>'
    assert main_text(page) == f"{text} {text}"


def test_odd_pages(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<p"), (4, "u", "just text"), (None, "u", "<b></i></b>"), (4, "u", "just text"),
            (5, "u", "<div>" * 3000 + "deep")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == len(rows)
    assert {r.page_id: r.text for r in got if r.page_id in (1, 2, 4, 5)} == {1: "", 2: "", 4: "just text", 5: "deep"}


def test_whole_story_around_adverts_and_sections():
    parts = [f"Part {i} of the story " + "goes on for quite a few more words " * (9 - i) for i in range(5)]
    first, second, third, fourth, fifth = (" ".join(p.split()) for p in parts)
    page = f"""<body><div><ul><li>Start<li>Contact</ul></div><div></div>
    <div><section><div><p>{first} <span class="ad">Buy now</span>to the end.</p><div class="ad">Buy now</div><p>{second}</p></div></section>
    <section><div><p>Short.</p></div></section><section><div><p>{third}</p><aside>See also</aside><p>{fourth}</p></div></section>
    <section><div><p>{fifth}</p></div></section></div><div></div><div>Imprint</div></body>"""
    assert main_text(page) == f"{first} to the end. {second} Short. {third} {fourth} {fifth}"


def test_marked_teaser_does_not_hide_the_story():
    text = " ".join(("A long paragraph of the story, with many words in it. " * 4).split())
    teaser = "<article><h2>Other news</h2><p>Read this as well.</p></article>"
    assert main_text(f"<body>{teaser}<div><p>{text}</p><p>{text}</p></div></body>") == f"{text} {text}"
    assert main_text(f"<main>{teaser}<div><p>{text}</p><p>{text}</p></div>{teaser}</main>") == f"{text} {text}"


def test_short_parts_of_the_marked_article_stay():
    text = " ".join(("A long paragraph of the story, with many words in it. " * 4).split())
    page = f"""<div>Welcome</div><main><h1>Title</h1><article><div><div>By us</div></div><div><div><p>{text}</p></div></div>
    <section><div><div><p>The end.</p></div></div></section></article></main><div>Imprint</div>"""
    assert main_text(page) == f"Title By us {text} The end."
