"""Making Python code that runs inside tasks available to the executors.

Functions given to ``applyInPandas`` / ``mapInPandas`` are pickled; by default a function is
pickled by reference to its module, which executors can only resolve if the package is
installed there. Modules holding such functions call :func:`ship_by_value` so their
functions travel with the task instead, and a job works even when only the driver has the
package on its path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
