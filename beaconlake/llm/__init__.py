"""Operators that prepare text corpora, embeddings and conversations for language-model training."""

from pyspark import cloudpickle

import beaconlake

# Pickle library code by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(beaconlake)
