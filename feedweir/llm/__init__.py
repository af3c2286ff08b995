"""Text corpus preprocessing for language-model training.

    web pages -> URL filtering -> main text extraction
    documents -> language, quality, toxicity -> deduplication -> redaction -> mixing -> token ids

The rest of the library does not depend on this package. Its executor-side code is pickled by value
and shipped with the tasks, so executors don't need it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
