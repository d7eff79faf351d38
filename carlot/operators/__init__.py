"""DataFrame -> DataFrame jobs of the listing pipeline.

``extract`` and ``crawl`` read stored pages; ``items`` cleans scraped items;
``wide`` normalises and splits the wide listing file; ``staged`` cleans the
staged tables before loading; ``integrity`` checks keys and ranges;
``loading`` loads and deletes; ``features``, ``fact`` and ``history`` build
derived tables.
"""
