"""Personal data, page text, tokens, URLs and the classifiers, on rows made up for the tests and on held-out labels."""

import base64
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from reelhouse.llm import bpe, personal, quality, queries, webpages
from reelhouse.llm.language import fit_languages, identify_languages
from reelhouse.llm.urls import Rule, judge_urls
from tests.llm import brute


def test_formal_spans_equal_their_patterns():
    rng = random.Random(4)
    texts = ["".join(rng.choice("a1.@-+ 2(_0") for _ in range(60)) for _ in range(5000)]
    for text in texts:
        found = {(s["kind"], s["start"], s["end"]) for s in personal.find_spans(text) if s["kind"] in personal.FORMAL}
        assert found == set(brute.formal_spans(text, personal.luhn))


def test_checksums_and_context_decide(spark):
    # Account, card and phone numbers are well-known examples, not real ones.
    texts = ["account GB82 WEST 1234 5698 7654 32", "account GB83 WEST 1234 5698 7654 32", "call (682) 555-5413", "lot (682) 555-5413", None, ""]
    rows = spark.createDataFrame([(k, t, "z") for k, t in enumerate(texts)], "id int, text string, spans string")
    found = {r.id: [s.kind for s in r.spans] for r in personal.personal_data(rows, "id", "text").collect()}
    assert found == {0: ["iban"], 1: [], 2: ["national_phone"], 3: [], 4: [], 5: []}
    assert personal.personal_data(rows.limit(0), "id", "text").isEmpty()
    assert len(personal.find_spans("a" * 200_000 + "1" * 200_000 + "@" * 9 + "1." * 50_000)) >= 0  # ends soon


def test_secrets_need_a_word_that_names_them():
    # Tokens and account numbers are made up for the test or well-known examples, not real ones.
    run = "3fdf5a35c7b8d733c0b5c7d364eda8ac88d929d1"
    for text in (f'token = "{run}"', f"API_KEY={run}", f"Authorization: Bearer {run}", f"my secret is {run}"):
        assert [(s["kind"], s["value"]) for s in personal.find_spans(text)] == [("secret", run)]
    for text in (run, f"commit {run}", "token = abc123", "secret " + "a" * 50, "password: " + "-" * 50, f"tokens{'_' * 50}{run}"):
        assert personal.find_spans(text) == []


def test_accounts_end_at_their_countrys_length():
    for text in ("IBAN DE89370400440532013000 BIC COBADEFF", "DE89 3704 0044 0532 0130 00 BIC", "to DE89370400440532013000"):
        assert [s["value"].replace(" ", "") for s in personal.find_spans(text)] == ["DE89370400440532013000"]
    for text in ("DE893704004405320130001", "DE88370400440532013000", "ZZ89370400440532013000", "DE89"):
        assert not [s for s in personal.find_spans(text) if s["kind"] == "iban"]


def test_tokens_equal_another_library_and_decode_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE)
    ranks = bpe.read_ranks(path)
    with open(path, "rb") as lines:
        other = tiktoken.Encoding("other", pat_str=bpe.PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}, special_tokens={})
    rng = random.Random(4)
    spans = [(32, 127), (160, 0x500), (0x3000, 0x9000), (0x1F600, 0x1F610), (9, 33)]
    texts = [None, "", "  a  \n\n b ", "<|endoftext|>", "a" * 3000, "!?" * 700]
    texts += ["".join(chr(rng.randrange(*rng.choice(spans))) for _ in range(80)) for _ in range(300)]
    rows = spark.createDataFrame([(k, t, b"") for k, t in enumerate(texts)], "id int, text string, ids binary")
    coded = bpe.encode(rows, "id", "text", ranks, decoded=True)
    found = {r.id: r for r in coded.collect()}
    assert {r.id: r.decoded for r in bpe.decode(coded, ranks).collect()} == {k: r.decoded for k, r in found.items()}
    for key, text in enumerate(texts):
        assert np.frombuffer(found[key].ids, "<u4").tolist() == other.encode_ordinary(text or "")
        assert bytes(found[key].decoded) == (text or "").encode()
    assert bpe.encode(rows.limit(0), "id", "text", ranks).isEmpty()


def test_wrapper_leaves_template_and_comments_out(spark):
    page = (
        '<html><body><div class="top">My site</div><div class=x><p>Story {0} of &lt;many<p>more <b>{0}</b>0 </div>'
        "<div>All rights kept</div><div id=comments><p>nice {0}</div></body></html>"
    )
    rows = [(k, f"http://a.b/{k}", page.format(k), "k") for k in range(9)] + [(9, None, None, None), (10, "http://c.d/", "<p>only\n one", "")]
    found = webpages.extract_text(spark.createDataFrame(rows, "id int, url string, html string, text string").repartition(3), "url", "html")
    texts = {r.page.id: r.text for r in found.collect()}
    assert texts == {**{k: f"Story {k} of <many\nmore {k}0" for k in range(9)}, 9: "", 10: "only one"}


def test_notice_on_every_page_is_left_out_of_the_article(spark):
    page = (
        "<body><article><h1><a href=/{0}>Title {0}</a></h1><p>Story {0}, by <a href=/x>Ann</a>, of <b>many</b><p>Copying needs <b>our</b> leave"
        "<p>More {0}<div>Thanks for reading</div><ul><li><a href=/1>See {0}<li><a href=/2>And {0}</ul></article><div>Unnamed {0}</div></body>"
    )
    pages = spark.createDataFrame([(k, f"http://a.b/{k}", page.format(k)) for k in range(9)], "id int, url string, html string")
    texts = {r.page.id: r.text for r in webpages.extract_text(pages.repartition(3), "url", "html").collect()}
    assert texts == {k: f"Title {k}\nStory {k}, by Ann, of many\nMore {k}" for k in range(9)}


def test_text_beside_teaser_cards_is_kept(spark):
    card = "<article class=card><h3><a href=/{0}{1}>Other {0}{1}</a></h3><p>Teaser {0}{1}</article>"
    story = "<div><p>The story {0} is told here at some length, <p>and goes on {0} for another paragraph of text.</div>"
    short = "<div><p>Brief {0}</div>"
    rows = [(k, f"http://{host}/{k}", "".join([text, card.replace("{1}", "1"), card.replace("{1}", "2")]).format(k)) for host, text in (("a.b", story), ("c.d", short)) for k in range(9)]
    pages = spark.createDataFrame(rows, "id int, url string, html string")
    for r in webpages.extract_text(pages, "url", "html").collect():
        if "a.b" in r.page.url:
            assert r.text == f"The story {r.page.id} is told here at some length,\nand goes on {r.page.id} for another paragraph of text."
        else:
            assert r.text.startswith(f"Brief {r.page.id}\n")


def test_article_is_kept_without_menus_and_broken_markup_ends_soon():
    html = "<nav><li>menu</nav><article><header>Title</header><p>One<br>two</p><aside>ad</aside><form>x</form><p>three</article><footer>f</footer>"
    assert webpages.main_text(html) == "Title\nOne two\nthree"
    for part in ("<", "<a ", '<a "', "<div>", "<p>", "</b>", "<!--", "<script>"):
        webpages.main_text(part * 20_000)


@pytest.mark.parametrize(
    "html",
    [
        '<div class="layout has-sidebar"><article><p>One<p>Two</article><div class="sidebar">Menu</div></div>',
        '<div class="no-sidebar"><main><p>One<p>Two</main></div><div class="cookie-notice">We use cookies</div>',
        '<div class="menu-page"><main><p>One<p>Two</main>Menu</div>',
        '<article><h2 id="related-work">One</h2><section id="search-methods">Two</section><section id="comments">No</section></article>',
        '<article><p>One<p>Two<div class="related-posts">More</div></article>',
    ],
)
def test_names_of_layouts_and_headings_drop_no_text(html):
    assert webpages.main_text(html) == "One\nTwo"


def test_copies_of_one_article_keep_their_text(spark):
    page = "<nav><a href=/>Home</a></nav><article><h1>Same title</h1><p>A long passage that all copies have.<p>Another of them.<p>Copy {}</article>"
    pages = spark.createDataFrame([(k, f"http://a.b/{k}", page.format(k)) for k in range(6)], "id int, url string, html string")
    texts = {r.page.id: r.text for r in webpages.extract_text(pages, "url", "html").collect()}
    assert texts == {k: f"Same title\nA long passage that all copies have.\nAnother of them.\nCopy {k}" for k in range(6)}


def test_url_rules_and_templates(spark):
    rules = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("block", "net", "/es/")]
    urls = [None, "no", "HTTP://A.NET/es/x?y", "x://a.com", "x://www.example.com/en/1#top", "x://bnet/es/1", "x://net/de/1"]
    rows = spark.createDataFrame([(k, u, 1) for k, u in enumerate(urls)], "id int, url string, host int")
    found = {r.id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(rows, "id", "url", rules).collect()}
    assert found == {
        0: ("", "", None, "allow"),
        1: ("", "", None, "allow"),
        2: ("a.net", "/es/x", "net/es/", "block"),
        3: ("a.com", "", None, "allow"),
        4: ("www.example.com", "/en/1", "example.com/en/", "block"),
        5: ("bnet", "/es/1", None, "allow"),
        6: ("net", "/de/1", None, "allow"),
    }
    assert judge_urls(rows.limit(0), "id", "url", rules).isEmpty()


def test_small_sections_do_not_share_the_template_of_blocked_ones(spark):
    rules = [Rule("block", "net", "/es/"), Rule("block", "net", "/fr/")]
    urls = [f"http://a.net/{part}/{k}" for part in ("es", "fr") for k in range(30)] + [f"http://a.net/s{k}/post-{k}" for k in range(25)]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "id int, url string"), "id", "url", rules).collect()
    assert {r.path for r in found if r.verdict == "block"} == {f"/{part}/{k}" for part in ("es", "fr") for k in range(30)}
    assert len(found) == len(urls)
    assert len({r.template for r in found if r.rule is None}) == 1  # small sections still share one


def test_pages_beside_a_deep_rule_are_allowed(spark):
    urls = [f"http://a.net/a/b/c/{part}/{k}" for part in ("bad", "good") for k in range(20)]
    rows = spark.createDataFrame(list(enumerate(urls)), "id int, url string")
    found = judge_urls(rows, "id", "url", [Rule("block", "net", "/a/b/c/bad/")]).collect()
    assert {r.id: r.verdict for r in found} == {k: "block" if k < 20 else "allow" for k in range(40)}


def test_languages_of_held_out_documents(spark, medium_dir):
    found = queries.identify_document_languages(spark, medium_dir)
    truth = queries.table(spark, medium_dir, "documents").select("doc_id", "lang")
    rows = found.where("held_out").join(truth, "doc_id").dropna().collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows) > 0


def test_texts_without_letters_have_no_language(spark):
    known = spark.createDataFrame([("the cat sat on the mat", "en"), ("el gato en la casa", "es"), (None, "xx"), ("12", None)], "text string, lang string")
    model = fit_languages(known, "text", "lang")
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "the mat"), (5, "la casa")], "id int, text string")
    assert {r.id: r.lang for r in identify_languages(rows, "id", "text", model).collect()} == {1: "und", 2: "und", 3: "und", 4: "en", 5: "es"}


def test_many_copies_do_not_crowd_out_a_language(spark):
    copies = spark.range(50_000).selectExpr("'hola' AS text", "'es' AS lang")
    others = [(f"el gato {k} duerme en la casa", "es") for k in range(20)] + [(f"the cat {k} sleeps in the house", "en") for k in range(20)]
    model = fit_languages(copies.union(spark.createDataFrame(others, "text string, lang string")), "text", "lang")
    assert model.languages.count("es") > 1  # more than the copied text
    rows = spark.createDataFrame([(1, "the house"), (2, "la casa")], "id int, text string")
    assert {r.id: r.lang for r in identify_languages(rows, "id", "text", model).collect()} == {1: "en", 2: "es"}


def test_quality_of_held_out_documents(spark, medium_dir):
    found = queries.classify_quality(spark, medium_dir)
    rows = found.where("held_out").join(queries.table(spark, medium_dir, "labels"), "doc_id").collect()
    for quality in (0, 1):
        own = [r.predicted == quality for r in rows if r.quality == quality]
        assert sum(own) >= 0.9 * len(own) > 0
    assert all(0 <= r.score <= 1 for r in rows)


def test_memory_of_statistics_does_not_follow_the_batch():
    texts = pa.array([f"text {k} made up for the test " * 20 for k in range(10_000)])
    tracemalloc.start()
    found = quality.statistics(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.shape == (10_000, len(quality.STATISTICS)) and peak < 30e6
    assert np.array_equal(found[7000:7010], quality.statistics(texts.slice(7000, 10)))
