"""Find companies' physical sites at scale with Spark DataFrames.

The package cleans a company listing into search keywords, parses a city file
into search centres, finds candidate places with spatial and keyword joins
(or replays stored answers of a places search service), matches names with
four fuzzy scorers, drops closed, irrelevant and duplicate places, and writes
one nested JSON record per company.

Every step is a function from DataFrames to a DataFrame, so steps compose with
``DataFrame.transform`` and Catalyst plans the whole chain at once.
"""

__version__ = "0.1.0"
