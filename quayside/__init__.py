"""quayside: Spark jobs that catalogue, extract, summarise and classify web publications.

Subpackages:

- ``sources``: table scans and sinks (declared schemas, staged replacement,
  CSV export) and the snapshot source of page fetches.
- ``functions``: column expressions for text and date rules, and the per-page
  HTML helper used inside Arrow batches.
- ``operators``: DataFrame-to-DataFrame jobs (extraction, cache, catalogue,
  listing walks, sentence reduction, classification, reports).
- ``plans``: end-to-end runs that compose the operators and write their tables.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialise this package's functions by value into Python tasks, so
    executors run its Arrow stages without having the package installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
