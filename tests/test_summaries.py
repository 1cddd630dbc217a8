"""Summaries per state and per token equal plain counts over the rows they summarise."""

import re
from collections import Counter

from conftest import folders
from sitelens.jobs import companies, locations, search


def test_keyword_token_frequency(spark):
    def words(text):
        return set(re.findall(r"\w+", re.sub("[\x80-\xff]", "", text or "").lower()))

    for folder in folders():
        places, keywords = Counter(), Counter()
        for r in spark.read.parquet(f"{folder}/places.parquet").select("name").collect():
            places.update(words(r.name))
        for keyword in {r.keyword for r in companies.normalize_keywords(spark, folder).collect()}:
            keywords.update(words(keyword))
        got = {r.token: (r.places, r.keywords) for r in search.keyword_token_frequency(spark, folder).collect()}
        assert got == {t: (places[t], n) for t, n in keywords.items()}
