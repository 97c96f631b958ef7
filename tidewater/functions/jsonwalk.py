"""A walk through JSON values of any depth, for use inside Arrow tasks."""

import json
import sys

from pyspark import cloudpickle

# Executors receive these functions with the task, so they need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def refuse(constant: str):
    raise ValueError(f"{constant} is not standard JSON")


def json_values(text: str):
    """An iterator of (path, value) over the text's JSON value and all values inside it, or None when
    the text is not standard JSON or nested deeper than the parser goes. Of repeated keys the last
    counts, and numbers are read as floats. A path has a slash and the key for every step, or ``/*``
    for an element; in keys ``~`` is written ``~0`` and ``/`` is written ``~1``."""
    try:
        return walk(json.loads(text, parse_int=float, parse_constant=refuse))
    except (ValueError, RecursionError):
        return None


def walk(value):
    open_values = [("", value)]
    while open_values:
        path, value = open_values.pop()
        yield path, value
        if isinstance(value, dict):
            open_values += ((f"{path}/{k.replace('~', '~0').replace('/', '~1')}", v) for k, v in value.items())
        elif isinstance(value, list):
            open_values += ((f"{path}/*", v) for v in value)
