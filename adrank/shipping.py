"""Ship Python code that runs inside Spark tasks by value.

Modules whose functions run on executors (``mapInPandas``, ``applyInPandas``) register
themselves here, so the functions travel with the task and executors do not need this
package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
