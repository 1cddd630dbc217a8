"""Jobs over the company listing: cleaning, word statistics, sampling and keywords.

Each job takes a session and the folder of raw tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitelens.operators import companies as K
from sitelens.operators.approx import approx_top_words as _approx_top_words
from sitelens.plans.inputs import company_keywords as _company_keywords
from sitelens.sources.companies_csv import scan_companies_csv as _scan_companies_csv
from sitelens.sources.tables import Tables


def _listing(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).company_listing


def scan_companies_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """The company CSV at ``csv_path`` read by header name, numbered in file order."""
    return _scan_companies_csv(spark, csv_path)


def filter_placeholders(spark: SparkSession, folder: str, column: str = "country") -> DataFrame:
    """Company rows whose ``column`` is neither NULL nor a placeholder."""
    return K.filter_placeholders(_listing(spark, folder), column)


def filter_country_code(spark: SparkSession, folder: str) -> DataFrame:
    """Company rows with a three-character country code."""
    return K.filter_country_code(_listing(spark, folder))


def select_country(spark: SparkSession, folder: str, code: str = "usa") -> DataFrame:
    """Company rows whose stored code equals the upper-cased ``code``."""
    return K.select_country(_listing(spark, folder), code)


def select_sector(spark: SparkSession, folder: str, sector: str = "Materials") -> DataFrame:
    """Company rows of one sector, case-sensitive."""
    return K.select_sector(_listing(spark, folder), sector)


def word_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every space-separated word of company names."""
    return K.word_frequencies(_listing(spark, folder))


def top_words(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The k most frequent words of company names."""
    return K.top_words(_listing(spark, folder), k)


def approx_top_words(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The k most frequent words with approximate counts, in one pass."""
    return _approx_top_words(_listing(spark, folder), k)


def random_sample(spark: SparkSession, folder: str, n: int = 20, seed: int = 42) -> DataFrame:
    """A seeded uniform sample of n company rows."""
    return K.random_sample(_listing(spark, folder), n, seed)


def remove_common_words(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Company names without the k most frequent words of the listing."""
    out = K.remove_common_words(_listing(spark, folder), k)
    return out.select("company_id", "company_name", "clean_name")


def normalize_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Quoted search keyword of every named company."""
    return K.normalize_keywords(_listing(spark, folder))


def remove_keyword(spark: SparkSession, folder: str, literal: str | None = "Inc") -> DataFrame:
    """Company names with every occurrence of a literal removed, then stripped."""
    return K.remove_keyword(_listing(spark, folder), literal).select("company_id", "cleaned")


def dedup_companies(spark: SparkSession, folder: str) -> DataFrame:
    """One company row per exact name."""
    return K.dedup_companies(_listing(spark, folder))


def company_keywords(spark: SparkSession, folder: str, country: str = "USA",
                     sector: str = "Materials", stop_words: int = 0, n: int = 20,
                     seed: int = 42) -> DataFrame:
    """Distinct search keywords of a seeded sample of one country's sector."""
    return _company_keywords(_listing(spark, folder), country, sector, stop_words, n, seed)


def company_keywords_from_csv(spark: SparkSession, csv_path: str, country: str = "USA",
                              sector: str = "Materials", stop_words: int = 0, n: int = 20,
                              seed: int = 42) -> DataFrame:
    """As :func:`company_keywords`, starting from the headed company CSV at ``csv_path``."""
    return _company_keywords(_scan_companies_csv(spark, csv_path), country, sector, stop_words, n, seed)


def keyword_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Keywords that several distinct company names normalise to."""
    return K.keyword_collisions(_listing(spark, folder))


def company_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """NULL, placeholder, blank and bad-code counts per listing column."""
    return K.company_quality_report(_listing(spark, folder))
