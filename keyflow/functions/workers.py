"""Making library code that runs inside Python workers self-contained.

Pandas and Arrow functions execute in Python worker processes,
which may not have this package installed. Registering their module with
PySpark's cloudpickle sends the module's functions and classes by value with
the job, so the workers need nothing but numpy, pandas and pyarrow.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def run_in_workers(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
