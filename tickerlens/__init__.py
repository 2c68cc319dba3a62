"""tickerlens: market-price and crypto-news analytics on Spark.

The package curates raw price ticks, news archives, provider feed responses and
stored web pages into tables; tags articles by the assets they mention and
scores their sentiment with a lexicon; joins sentiment to prices by time
window; forecasts each coin's next price and tracks the forecasts' rolling
error; and profiles the raw data.  Every operator is a ``DataFrame ->
DataFrame`` or ``Column -> Column`` function, so the same code serves batch
jobs and Structured Streaming queries wherever Spark allows.

Layout:

* ``functions``  - column expressions (parsing, text, HTML, arrays)
* ``operators``  - DataFrame transformations grouped by subject
* ``sources``    - table readers, archive writers and file exports
* ``streaming``  - Structured Streaming jobs built from the same operators
* ``plans``      - end-to-end jobs, one per named query, taking
                   ``(spark, root)`` where ``root`` holds the input tables
"""

__version__ = "0.1.0"
