"""Operations for preparing language-model training data: duplicates, shards, secrets, personal data,
chats, tokens, benchmark leaks, URL filters and text quality.

Functions of this package that run in Python workers are sent with the job, so executors need
the packages it imports but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
