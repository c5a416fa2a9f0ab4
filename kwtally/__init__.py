"""Keyword reports on Spark: counts of chosen keywords per entity, the entities
each keyword dominates, and the groups of entities that rank the keywords alike.

Packages: ``functions`` (column expressions), ``sources`` (readers, schemas and
writers), ``operators`` (chainable DataFrame transformations), ``plans``
(end-to-end reports and jobs) and ``streaming`` (restartable streams). The
most used entry points are importable from here.
"""

from kwtally.plans.corpus import (
    both_reports_job,
    corpus_keyword_counts,
    dominance_report,
    dominance_report_job,
    ranking_report,
    ranking_report_job,
)
from kwtally.plans.documents import table_keyword_counts
from kwtally.sources.corpus import read_text_files

__version__ = "0.1.0"

__all__ = [
    "both_reports_job",
    "corpus_keyword_counts",
    "dominance_report",
    "dominance_report_job",
    "ranking_report",
    "ranking_report_job",
    "read_text_files",
    "table_keyword_counts",
]
