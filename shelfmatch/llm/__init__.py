"""Text preprocessing for language model training. Nothing else in the library depends on this package.

``url_filter``       allowlist and blocklist rules for hosts and paths
``html_extraction``  main content extraction from web pages
``quality``          a quality classifier that also accounts for a document's site
``simhash``          near-duplicate clustering
``chosen_path``      document clustering by shingle set similarity
``periodic_runs``    detection of consecutively repeated word sequences
``substring_dedup``  removal of passages that appear in an earlier document
``fingerprints``     order-independent, updatable document fingerprints
``mixing``           source mixing by target weights
``packing``          document packing into fixed-length sequences
``token_store``      token IDs in binary shards, with lookup by key
``neighbors``        approximate nearest neighbor search over embeddings
``lexical_search``   BM25 document retrieval
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with tasks and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
