"""carlot: Spark jobs for used-car classified listings.

The package turns stored listing web pages and scraped items into a
normalised listing database and answers market questions over it, all as
DataFrame jobs:

* ``carlot.sources``   -- readers and writers (listing tables, the wide CSV
  file, staged table CSVs, JSON-lines feeds, JDBC, the published database).
* ``carlot.functions`` -- column expressions shared by the jobs (stripping,
  number and flag parsing, listing ids from URLs, exact means).
* ``carlot.operators`` -- DataFrame -> DataFrame jobs: page extraction, item
  cleaning, wide-file normalisation, pre-load cleaning, integrity checks,
  loading, feature tables and the year-partitioned fact table.
* ``carlot.plans``     -- end-to-end jobs and the market reports.
* ``carlot.streaming`` -- the same cleaning and loading as restartable
  Structured Streaming queries.
"""

__version__ = "0.1.0"
