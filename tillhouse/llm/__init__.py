"""Operators that prepare a text corpus for LLM training. The rest of the library does not depend on them.

Every operator takes DataFrames and returns a DataFrame. Operators that pass input columns through overwrite
any column with the same name as an output column and leave the others unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so the library does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
