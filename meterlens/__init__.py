"""meterlens: energy-meter analytics as composable Spark DataFrame functions.

Every operator takes DataFrames keyed by ``meter_id`` and returns a DataFrame, so one
call covers a single household or a whole fleet of meters.  Work is expressed with
Spark SQL expressions, windows, joins and MLlib; pandas only runs inside Spark tasks
where an operator is inherently recursive (forecast roll-forward, isolation trees).
"""

import sys

from pyspark import cloudpickle

from meterlens.session import build_session, workspace

# Functions of this package that run inside Python workers (grouped pandas functions)
# travel by value, so executors need only pyspark, pandas and NumPy installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["build_session", "workspace"]
