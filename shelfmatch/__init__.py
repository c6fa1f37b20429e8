"""Match a retailer's catalog against market offers with Spark.

``functions``  column expressions: cleaning, prices, tokens, BM25
``operators``  DataFrame transformations: prepare, index, search, label, report
``sources``    readers and writers: CSV deliveries, the label map, the index, saved runs
``plans``      end-to-end batch jobs that read from and write to storage
``streaming``  Structured Streaming versions of the batch jobs
``analytics``  market and quality metrics derived from matches
``learning``   weights and models trained on verdicts and labelled offers
``queries``    built-in queries over a folder of Parquet tables
"""

__version__ = "0.3.0"
