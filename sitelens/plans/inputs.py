"""Pipelines that prepare search inputs: company keywords and city centres."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.operators import cities as C
from sitelens.operators import companies as K
from sitelens.sources.cities import quarantine_city_lines, scan_cities_delimited, valid_cities


def company_keywords(listing: DataFrame, country: str = "USA", sector: str = "Materials",
                     stop_words: int = 0, n: int = 20, seed: int | None = 42,
                     name_column: str = "company_name") -> DataFrame:
    """Distinct quoted search keywords of a seeded sample of one country's sector.

    Steps, in order: drop country placeholders and codes that are not three
    characters, keep the country (stored code equals the upper-cased
    argument), drop NULL names, learn ``stop_words`` common words from these
    rows and remove them (before the sector filter, which would change the
    counts), keep the sector, sample n rows, normalise names to keywords.
    Repeated names stay through sampling, so two rows may give one keyword.
    """
    rows = K.filter_country_code(listing)
    rows = K.select_country(rows, country)
    rows = rows.where(F.col(name_column).isNotNull())
    rows = K.remove_common_words(rows, stop_words, name_column, "_clean_name")
    rows = K.select_sector(rows, sector)
    sample = K.random_sample(rows, n, seed)
    return K.normalize_keywords(sample, "_clean_name").select("keyword").distinct()


def city_centres(lines: DataFrame, state: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(ordered unique centres, quarantined lines) from the raw city file.

    Malformed lines go to the quarantine and nowhere else; the state filter
    runs before the per-name dedup, so a name taken in another state does not
    hide this state's city.
    """
    parsed = scan_cities_delimited(lines)
    centres = C.dedup_cities(C.select_state(valid_cities(parsed), state))
    return centres, quarantine_city_lines(parsed)


def search_cities(lines: DataFrame, state: str | None = "New Calder", n: int | None = 20,
                  inclusive: bool = False) -> DataFrame:
    """The first n centres of a state, in file order."""
    centres, _ = city_centres(lines, state)
    return C.limit_cities(centres, n, inclusive)
