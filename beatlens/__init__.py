"""Spark jobs that report on police searches by volume, type, demographics, outcome and location.

* ``functions``: column expressions.
* ``operators``: domain-agnostic DataFrame transformations.
* ``sources``: readers and writers.
* ``plans``: the batch jobs, from raw records to finished reports.
* ``streaming``: incremental updates to the same tables as files arrive.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
