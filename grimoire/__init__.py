"""grimoire: Spark jobs over a crawl of an online spell database.

The library turns fetched HTML pages into typed spell records, keeps one
current record per page, searches records with the crawler's two finders,
audits and ranks the site's link graph with the crawler's PageRank, and
reports on crawl health -- in batch and as Structured Streaming jobs.

Functions that run Python inside tasks live in this package, which is
shipped to workers by value so executors need not have it installed.
"""

from pyspark import cloudpickle as _cloudpickle

import grimoire as _self

_cloudpickle.register_pickle_by_value(_self)

# Streaming checkpoints are bound to the version of the jobs that wrote them.
__version__ = "0.3.0"

__all__ = ["__version__"]
