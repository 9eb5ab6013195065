import html as chars
import random
import re

import pyarrow.parquet as pq

from tablesync.llm.html_text import Page, extract_main_text, main_texts, marked, node_model, training_page


def test_layouts_it_has_not_seen():
    rng = random.Random(77)
    pages = [Page(training_page(rng)) for _ in range(200)]
    right = lost = extra = 0
    for page, got in zip(pages, main_texts([training_page(r) for r in [random.Random(77)] for _ in range(200)], node_model())):
        want, found = page.text(marked(page)).split("\n"), got.split("\n")
        right += len(set(want) & set(found))
        lost, extra = lost + len(set(want) - set(found)), extra + len(set(found) - set(want))
    assert lost < 0.03 * right and extra < 0.03 * right, (right, lost, extra)


def test_articles_of_real_layouts_come_out_whole(data_root):
    pages = pq.read_table(data_root / "sf0.01" / "pages.parquet")["html"].to_pylist()
    wrong = 0
    for page, got in zip(pages, main_texts(pages, node_model())):
        inner = re.search(r"<article>(.*?)</article>", page, re.S)[1]
        blocks = (chars.unescape(re.sub(r"<[^>]*>", " ", b)) for b in re.split(r"</?(?:p|h1)>", inner))
        wrong += got != "\n".join(filter(None, (" ".join(b.split()) for b in blocks)))
    assert wrong <= 0.01 * len(pages)


def test_formulas_code_tables_and_lists_of_an_article_stay():
    article = """<h1>How rain is measured in towns</h1>
    <p>The value of <math><mi>x</mi><mo>=</mo><mn>42</mn></math> is well known, and <code>read(x)</code> gives it back.</p>
    <pre>for day in week:
        print(day)</pre>
    <table><tr><th>Town</th><th>Rain</th></tr><tr><td>Northam, by the sea</td><td>12 mm</td></tr></table>
    <ul><li>Empty the glass every morning.</li><li>Write the height down, with the date.</li></ul>
    <ol><li>One <em>more</em> thing</li></ol><dl><dt>Gauge</dt><dd>A glass with a scale.</dd></dl>
    <blockquote><p>Rain is rain, they say here.</p></blockquote>
    <p>That is all there is to it, for now.</p>"""
    want = """How rain is measured in towns
The value of x=42 is well known, and read(x) gives it back.
for day in week: print(day)
Town\nRain\nNortham, by the sea\n12 mm
Empty the glass every morning.\nWrite the height down, with the date.
One more thing\nGauge\nA glass with a scale.
Rain is rain, they say here.
That is all there is to it, for now."""
    menu = "<nav><ul><li><a href='/'>Home</a></li><li><a href='/all'>All news</a></li></ul></nav>"
    page = f"<html><head><title>Rain</title></head><body>{menu}<article>{article}</article><footer>All rights reserved</footer></body></html>"
    assert main_texts([page, page], node_model()) == [want, want]


def test_odd_pages(spark):
    deep = "<div>" * 20_000 + "x"
    rows = [(1, None), (2, ""), (3, "<article><p>a&nbsp;&lt;b&gt;\n c<br>d<p>e &amp; f</article><script>1<2</script>"), (4, deep), (5, "<p"), (5, "<p"), (6, "</div></p>&#x1F642;")]
    df = spark.createDataFrame([(i, h, 0) for i, h in rows], "page_id long, html string, text int")
    got = {r["page_id"]: r["text"] for r in extract_main_text(df).collect()}
    assert got[1] == got[2] == "" and got[3] == "a <b> c d\ne & f" and all(t is not None for t in got.values())
    assert extract_main_text(df.limit(0)).count() == 0
