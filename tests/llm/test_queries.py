"""The registered corpus queries over whole tables, empty ones included. All rows are made up for the tests."""

from hashlib import sha256

import pytest

from reelhouse.llm import queries
from tests.llm import brute

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with a few documents, and one where every table is empty."""
    shared = "This line is shared by all of them."
    texts = [None, "", f"One\n{shared}", f"Two\n{shared}", f"two\n{shared}", "very long words " * 4000, "Mail ann@example.com or 10.0.0.1"]
    docs = [(k, t, "en" if k % 2 else None, "web", 0) for k, t in enumerate(texts)]
    labels = [(k, int(k > 3), 0) for k in range(7)]
    items = [("item", "very long words very long words very long words very")]
    full, empty = (str(tmp_path_factory.mktemp(name)) for name in ("full", "empty"))
    for name, rows, schema in [
        ("documents", docs, DOCUMENTS),
        ("labels", labels, "doc_id long, quality int, toxic int"),
        ("benchmark", items, "item_id string, text string"),
        ("pages", [(1, "http://a.b/c", "<p>Text</p>")], "page_id long, url string, html string"),
    ]:
        for folder, some in ((full, rows), (empty, [])):
            spark.createDataFrame(some, schema).write.parquet(f"{folder}/{name}.parquet")
    return full, empty, docs


def test_digest_columns_equal_plain_ones(spark, tables):
    full, _, docs = tables
    texts = {k: text or "" for k, text, *_ in docs}

    def digest(text):
        return sha256(text.encode()).hexdigest()

    found = {r.doc_id: r for r in queries.find_exact_duplicates(spark, full).collect()}
    assert {k: r.text_sha256 for k, r in found.items()} == {k: digest(brute.lowered(t)) for k, t in texts.items()}
    assert {k for k, r in found.items() if not r.kept} == {0, 3}
    kept = brute.without_shared_lines([(k, t) for k, t, *_ in docs], 20, 3)
    found = queries.remove_shared_lines(spark, full).collect()
    assert {r.doc_id: (r.kept_sha256, r.n_lines, r.n_dropped) for r in found} == {k: (digest(t), n, d) for k, (t, n, d) in kept.items()}
    spans = {r.doc_id: (r.n_email, r.n_ip, r.base_sha256) for r in queries.find_personal_data(spark, full).collect()}
    assert spans[6] == (1, 1, digest("email:5:20,ip:24:32")) and spans[0] == (0, 0, digest(""))
    hits = {r.doc_id: (r.n_hit, r.items_sha256) for r in queries.find_contamination(spark, full).collect()}
    assert hits[5] == (11_998, digest("item"))  # the passage ends two words before the text does
    assert hits[0] == (0, digest(""))


def test_every_query_gives_nothing_for_empty_tables(spark, tables):
    every = [
        queries.find_personal_data,
        queries.find_exact_duplicates,
        queries.find_near_duplicates,
        queries.remove_shared_lines,
        queries.extract_pages,
        queries.find_contamination,
        queries.classify_quality,
        queries.judge_page_urls,
        queries.identify_document_languages,
        queries.score_documents,
    ]
    for query in every:
        assert query(spark, tables[1]).collect() == [], query.__name__


def test_classifiers_take_odd_texts(spark, tables):
    scores = queries.classify_quality(spark, tables[0]).collect()
    assert len(scores) == 7 and all(0 <= r.score <= 1 for r in scores)
    found = {r.doc_id: r.lang_pred for r in queries.identify_document_languages(spark, tables[0]).collect()}
    assert found[0] == found[1] == "und" and found[5] == "en"
