"""Jobs that turn a raw text corpus into training data: scoring, removing
copies and leaked benchmark text, mixing, sharding, archiving and searching.

Each module holds one operator over Spark DataFrames; ``corpus_jobs`` runs
them over the tables ``documents``, ``labels``, ``benchmark``, ``pages`` and
``embeddings`` of a folder.
"""

import sys

from pyspark import cloudpickle

# Tasks get the functions themselves, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
