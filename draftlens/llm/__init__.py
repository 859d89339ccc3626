"""Operators for preparing text corpora: language identification, exact and near
duplicates, decontamination, sharding, tokenisation, and scans for licences, secrets and
toxic text."""

import sys

from pyspark import cloudpickle

# Functions of this package that run in Python workers travel with the job, so workers
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
