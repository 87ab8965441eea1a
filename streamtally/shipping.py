"""Ship library code that runs in Python workers along with the task.

Functions handed to ``mapInPandas``, ``foreachPartition`` or a Python data
source are pickled; by default a function from an importable module is
pickled by reference, which fails on executors where this package is not
installed.  Registering the module makes its functions travel by value.
"""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle


def ship_by_value(module: ModuleType) -> None:
    """Pickle functions and classes defined in ``module`` by value."""
    cloudpickle.register_pickle_by_value(module)
