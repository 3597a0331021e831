"""Review mining on Spark: city splits, user profiles, rating prediction and topic retrieval."""

import sys

from pyspark import cloudpickle

from forkcast.session import build_session
from forkcast.sources.inputs import Inputs
from forkcast.sources.outputs import Outputs
from forkcast.sources.scratch import passing_tables

__all__ = ["Inputs", "Outputs", "build_session", "passing_tables"]

# Pickle the few NumPy helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
