"""Runnable jobs: each takes a SparkSession and the folder holding the raw tables.

The raw tables are ``company_listing``, ``city_lines``, ``places``,
``search_responses``, ``detail_responses`` and ``denied_types``, one parquet
file each.  Jobs that write tables put them under the session's shared
checkpoint folder (see :mod:`sitelens.session`) and return what they wrote.
"""
