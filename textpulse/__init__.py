"""textpulse: lexicon-based sentiment analytics for social posts and company news on Spark.

The package turns stored post streams, raw streaming-API lines, RSS/Atom feed documents and
article-search replies into typed tables, tokenises their text, scores it against a word list
and totals the scores by any key, in batch or as Structured Streaming jobs.

Layout:

- ``sources``   readers and parsers that turn stored tables into typed frames
- ``functions`` column expressions (tokens, city/state, UTC calendar helpers)
- ``operators`` reusable DataFrame operators (lexicon matching, scoring, merges, rollups)
- ``plans``     end-to-end jobs, each a function of ``(spark, data_dir)``
- ``streaming`` Structured Streaming jobs with checkpoints and replay-safe sinks
"""

__version__ = "0.1.0"
