"""Serialisation setup for running Python tasks on executors without this package installed."""

from pyspark import cloudpickle

import tillworks


def enable_pickle_by_value() -> None:
    """Pickle this package's functions and classes by value, so executors need not import it."""
    cloudpickle.register_pickle_by_value(tillworks)
