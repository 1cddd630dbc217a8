"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage is a function of (spark, docs, folder) that works on all documents the
stage before it kept.  Its result is written as parquet and read again, so a run
that loses executors repeats one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitelens.llm.mixing import mixed_documents
from sitelens.llm.quality import good_documents
from sitelens.llm.simhash import drop_near_duplicates
from sitelens.llm.tables import read_text_table
from sitelens.llm.word_bpe import encoding_digests, tokenizer_definition
from sitelens.session import staged


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return good_documents(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them; the last one of a shard may be cut short."""
    return mixed_documents(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token counts and digests of the ids and of the text decoded from them."""
    return encoding_digests(docs, tokenizer_definition("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = read_text_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, folder), "corpus")
    return docs
