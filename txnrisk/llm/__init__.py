"""Training-data preparation over text tables: deduplicate, filter, score, mix, shard and tokenize.

Every operator takes a DataFrame with an integer id column and a text column
and returns a DataFrame; :mod:`txnrisk.llm.jobs` applies them to a folder of
landed tables with production settings.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with them, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
