"""Make the modules that hold Python UDFs travel with the UDFs themselves.

Python workers on the executors may not have this package installed.  A module
registered here is pickled by value, so a UDF defined in it carries the
helpers it calls.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


# Modules registered here refer to this one.
ship_by_value(__name__)
