"""panelrank: cross-sectional ranking of trading symbols on Spark.

The package turns landed 5-minute price bars and exchange REST responses into
a clean bar panel, per-bar features and next-bar return labels, rankings and
long/short signals, their evaluation, and priced and sized order intents, in
batch and with Structured Streaming.  Every operator is a DataFrame-to-DataFrame
function; nothing is sent to an exchange.

Layout:

* ``sources``   -- table readers, landed-file path parsing, JSON response decoders, sinks
* ``functions`` -- Column expressions (ratios, calendar parts, decimal rounding)
* ``operators`` -- panel operators (features, ranks, signals, evaluation, orders)
* ``ml``        -- distributed LambdaRank ranker, its scoring and persistence
* ``plans``     -- whole jobs over a folder of tables, one per named query
* ``streaming`` -- Structured Streaming jobs that keep the tables current
"""

__version__ = "0.1.0"
