"""Jobs over a folder of stored tables, each ``job(spark, base_dir) -> DataFrame``.

- ``listings``: listing items, next links, walks, the full crawl, new items and the
  catalogue refresh.
- ``pages``: page text blocks, summaries, cleaning-step reports, change history and the
  raw-page classification slice.
- ``cache``: cache resolution, misses, attached summaries, model text, updates and fills
  (stored or live fetches), orphans, stale entries, coverage and run statistics.
- ``reduction``: sentences, terms, TF-IDF, relevance, similarity, MMR and reduced texts.
- ``classification``: the decision steps, text and catalogue classification and the
  reports on the classified table; ``zero_shot`` runs them with a supplied model.
- ``catalogue``: scans, dates, shares, cleaning and export, fetch and URL reports.
- ``updates``: whole runs from listings to the classified catalogue, and changed publications.
- ``archive``: withdrawn publications, moved out of the catalogue.
- ``review``: label history, the effect of reduced texts, labels suggested for review, and team briefings.
- ``runs``: the counts a run reports. ``streams``: the streaming jobs over stored tables.

Modules also hold DuckDB statements (``*_SQL``) that restate results for checking.
"""
