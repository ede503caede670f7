"""Every corpus job on empty tables, and on odd rows with and without columns whose names clash. All texts are made up for the tests."""

from __future__ import annotations

import pytest

import corpus_pipeline
from cardsieve.llm import contamination, hosts, language, personal_data, quality, repeats, simhash, tokens
from tests.conftest import rows_of

#: Names that the operators give to columns of their own somewhere.
CLASHING = (
    "_found allowed anchor bad block component_id content cut distrust fingerprint first fit held_out hits_card host item_id keep_id"
    " item_text items key keys label language last low lowest n node quality_score r regions repeat root row rule score spans token_ids unnamed verdict weight word"
).split()
LONG = "a long text of many words, among them mail ann@example.org and 192.168.0.1, goes on and on " * 3000
TEXTS = [None, "", " \t\n", "ab", "Ünïcödé 🙂 text", "the same words stand in two documents here", "the same words stand in two documents here", LONG]
DOCUMENTS = [(i, text, "en" if i % 2 else None, None, None) for i, text in enumerate(TEXTS)] + [(None, "no id", None, "web", 5)] + [(5, TEXTS[5], "en", None, None)]
PAGES = [(1, "http://Example.org/es/x", "<a href='//other.net/'>x</a>"), (2, None, None), (3, "no host", ""), (4, "http://other.net/?q", None), (None, "http://a.com/de/", "x"), (1, "http://Example.org/es/x", None)]
TABLES = {
    "documents": (DOCUMENTS, "doc_id long, text string, lang string, source string, n_chars long"),
    "labels": ([(1, 0), (3, 1), (5, 1), (7, None), (99, 0), (None, 1)], "doc_id long, quality int"),
    "benchmark": ([(1, "words stand in two documents here"), (2, None), (3, ""), (None, "x"), (1, "words stand in two documents here")], "item_id long, text string"),
    "pages": (PAGES, "page_id long, url string, html string"),
}
JOBS = [
    simhash.near_duplicate_documents,
    contamination.contaminated_documents,
    personal_data.personal_data_spans,
    tokens.tokenized_documents,
    language.predicted_languages,
    quality.scored_documents,
    repeats.documents_without_repeats,
    hosts.judged_urls,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("odd")
    for name, (rows, schema) in TABLES.items():
        table = spark.createDataFrame(rows, schema)
        clashing = table.selectExpr("*", *(f"'x' AS {column}" for column in CLASHING if column not in table.columns))
        for kind, df in {"empty": table.limit(0), "plain": table, "clashing": clashing}.items():
            df.coalesce(2).write.parquet(f"{root}/{kind}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__module__.split(".")[-1])
def test_odd_tables(spark, folders, job):
    assert job(spark, f"{folders}/empty").count() == 0
    plain, clashing = job(spark, f"{folders}/plain"), job(spark, f"{folders}/clashing")
    assert plain.columns == clashing.columns
    assert rows_of(plain) == rows_of(clashing)
    if job not in (contamination.contaminated_documents, corpus_pipeline.run):
        assert plain.count() == len(PAGES if job is hosts.judged_urls else DOCUMENTS)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]], ids=lambda stage: stage.__name__)
def test_stages_keep_all_columns(spark, folders, stage):
    docs = spark.read.parquet(f"{folders}/clashing/documents.parquet")
    kept = stage(spark, docs, f"{folders}/clashing")
    assert kept.schema.names == docs.schema.names
    added = [column for column in CLASHING if column in docs.columns]
    rows = kept.select(*added).distinct().collect()
    assert [set(row) for row in rows] == [{"x"}]


def test_unlabelled_documents_with_letters_stay(spark):
    docs = spark.createDataFrame([(*row[:2], None, *row[3:]) for row in DOCUMENTS], TABLES["documents"][1])
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert rows_of(kept) == rows_of(docs.where("trim(text) RLIKE '[a-z]'"))
    assert kept.count() == len(DOCUMENTS) - 3
