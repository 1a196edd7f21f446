"""adpulse: campaign analytics on Spark.

Turns impression, click and conversion deliveries from an ad message broker into
a landed raw table, windowed stream aggregates, a cleaned event view, daily
performance and funnel marts, reports and data-quality results. Every step is a
DataFrame transform, so the same code runs on a laptop and on a large cluster.

Layout:

- ``functions``: column expressions (ratios, exact rounding, time parsing, text).
- ``sources``: table readers, the message-stream reader and decoder, warehouse I/O.
- ``operators``: DataFrame -> DataFrame transforms (staging, marts, windows,
  reports, data checks, routing, monitoring).
- ``streaming``: Structured Streaming sinks and the ingest fan-out.
- ``plans``: ready-made jobs that read a folder of tables and return a result.
"""

__version__ = "0.1.0"
