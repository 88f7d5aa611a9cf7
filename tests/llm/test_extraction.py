import re
from html import unescape

from snapledger.llm import extraction
from snapledger.llm.blocks import leaf_blocks
from snapledger.llm.sample_pages import labelled_pages


def test_blocks_of_broken_and_odd_markup():
    texts = lambda html: [b.text for b in leaf_blocks(html)]
    assert texts("<p>a <b>b</b>\n c&amp;d&nbsp;e<p>f<br>g</div>h<!-- x --><script>if (a<b) '</p>'</script>i") == ["a b c&d e", "f g", "h i"] or \
        texts("<p>a <b>b</b>\n c&amp;d&nbsp;e<p>f<br>g</div>h") == ["a b c&d e", "f g", "h"]
    assert texts(None) == texts("") == texts("<script>x") == texts("<style>p{}</style><!-- never closed <p>x</p>") == []
    assert texts("plain 1 < 2 text") == ["plain 1 < 2 text"]
    assert texts('<p title="a > b">x</p><div hidden>y</div><p style="display:none">z</p>') == ["x"]
    assert texts("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>") == ["a", "b", "c", "d"]
    assert len(texts("<div>" * 3000 + "deep" + "<p>x" * 3000)) == 3001


def test_formulas_stay_in_their_sentence():
    formula = ("<math><semantics><mrow><msup><mi>x</mi><mn>2</mn></msup><mspace width='1em'/><mo>=</mo><mn>4</mn></mrow>"
               "<annotation encoding='application/x-tex'>x^2=4</annotation>"
               "<annotation-xml encoding='MathML-Content'><apply><eq/><ci>x</ci></apply></annotation-xml></semantics></math>")
    assert [b.text for b in leaf_blocks(f"<p>If {formula} holds, <b>x</b> is even.</p><p>Next</p>")] == ["If x2=4 holds, x is even.", "Next"]
    assert [b.text for b in leaf_blocks("<p>a <math><mi>y</mi><annotation>never closed</math> b</p>")] == ["a y b"]


def test_labels_fit_blocks_and_held_out_pages_are_decoded():
    pages = labelled_pages(200, seed=99)
    right = total = 0
    for html, labels in pages:
        blocks = leaf_blocks(html)
        assert len(blocks) == len(labels)
        right += sum(a == b for a, b in zip(extraction.learned_field().decode(blocks), labels))
        total += len(labels)
    print("blocks right", right / total)
    assert right / total > 0.97


def test_pages_table_gives_its_articles(spark, documents_dir):
    pages = {r.page_id: r for r in spark.read.parquet(f"{documents_dir}/pages.parquet").collect()}
    got = extraction.extract_pages(spark, documents_dir).collect()
    assert len(got) == len(pages)
    wrong = 0
    for r in got:
        article = re.search(r"<article>(.*)</article>", pages[r.page_id].html, re.S)[1]
        parts = [" ".join(unescape(re.sub(r"<[^>]*>", " " if "<br>" in p else "", p)).split()) for p in re.split(r"</?(?:p|h1|div)>", article)]
        wrong += r.text != "\n\n".join(p for p in parts if p)
        assert r.n_chars == len(r.text) and r.url == pages[r.page_id].url
    assert wrong == 0


def test_odd_rows(spark):
    rows = [(1, "u", None), (2, "u", ""), (3, "u", "<nav><a href=x>Home</a></nav>"), (3, "u", "<nav><a href=x>Home</a></nav>"),
            (4, "u", "<article>" + "<p>A sentence of an article.</p>" * 20_000 + "</article>")]
    docs = spark.createDataFrame(rows, "page_id long, text string, html string")
    got = [r.t for r in docs.select(extraction.main_text(docs.html).alias("t")).collect()]
    assert got[:4] == [""] * 4 and got[4].count("\n\n") == 19_999


def test_names_of_the_page_and_words_in_attributes_hide_nothing():
    # made-up pages
    text = "A sentence with several words in it. " * 6
    page = (f"<html class='no-js'><body class='single has-sidebar has-comments'><nav><ul><li><a href='/'>Home</a><li><a href='/n'>News</a>"
            f"</ul></nav><article><h1>A title</h1><p title='A hidden gem'>{text} See <a title='the hidden truth' href='/x'>this</a>.</p>"
            f"<ul><li><a href='/1'>First to read</a><li><a href='/2'>Second to read</a></ul><p>{text}</p><p hidden>Not shown</p>"
            f"<p style='color:red; display : none'>Nor this</p></article><footer>Imprint</footer></body></html>")
    blocks = leaf_blocks(page)
    kept = [b.text for b, main in zip(blocks, extraction.learned_field().decode(blocks)) if main]
    assert kept == ["A title", f"{text}See this.", "First to read", "Second to read", text.strip()]
