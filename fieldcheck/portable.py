"""Ship the Python bodies of pandas UDFs to executors by value.

Functions defined in this package are pickled by reference by default, so
every executor would need the package installed.  Modules that hold code
run inside tasks register themselves here, which makes their functions
travel with the task instead; clusters that install the package (or pass
it with ``--py-files``) work the same way.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
