"""Prepare a document corpus for training: keep known languages, drop near-duplicates and benchmark leaks, mask personal data, tokenize.

Every stage takes (spark, documents, tables_dir) and returns a DataFrame. ``run`` writes each
stage's result as Parquet in the cluster's shared folder and hands the stored table to the next
stage, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.llm.contamination import without_contamination
from cardsieve.llm.language import UNKNOWN, has_letter, learn_languages, with_language
from cardsieve.llm.personal_data import without_personal_data
from cardsieve.llm.simhash import without_near_duplicates
from cardsieve.llm.tables import unused_name
from cardsieve.llm.tokens import tokenizer_definition, with_tokens
from cardsieve.plans.runs import saved
from cardsieve.sources.tables import read_table

#: A document goes when no language has at least this share of the likelihood.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; those without letters or with no clear language go.

    Where no document has both text and language, none can be learned, and every document with a letter stays.
    """
    model = learn_languages(docs)
    if model is None:
        return docs.where(has_letter())
    name = unused_name(docs, "language")
    guess = F.col(name)
    known = with_language(docs, model, name).where((guess["lang"] != UNKNOWN) & (guess["score"] >= MIN_LANGUAGE_SCORE))
    return known.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_contamination(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by marks and ``n_chars`` counted anew."""
    return without_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's id, language, source and token ids."""
    tokens = with_tokens(docs, tokenizer_definition())
    return tokens.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored documents after all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
