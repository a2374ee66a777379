"""opinionlens: measure opinion about keywords in large text collections with Spark.

The library reads archived tweet search results, archived video search responses
and uploaded text, CSV and JSON files; it scores text with a lexicon-and-rules
sentiment method expressed as DataFrame operations; it keeps raw and scored
stores with upsert and per-keyword overwrite semantics; and it reports polarity
shares, score distributions, top items and trends as DataFrames.

Layout:

- ``sources``: typed readers for the archive tables, upload parsing, video payloads.
- ``functions``: column expressions (tokenizer, sentence splitter, day buckets).
- ``operators``: DataFrame-to-DataFrame building blocks (scoring, reports, profiles).
- ``plans``: jobs over a data folder, and the stores they write.
- ``streaming``: Structured Streaming forms of the store-maintaining jobs.
"""

__version__ = "0.1.0"
