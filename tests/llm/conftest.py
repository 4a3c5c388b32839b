"""Autouse fixture that validates broadcast values in all corpus tests."""

import pickle

import pytest
from pyspark import SparkContext


@pytest.fixture(autouse=True)
def broadcasts_need_no_copy_of_the_package(monkeypatch):
    """Reject broadcasts that reference the package: classes are pickled by name, and cluster workers may lack it."""
    original_broadcast = SparkContext.broadcast

    def checked_broadcast(sc, value):
        assert isinstance(value, bytes) or b"classwright" not in pickle.dumps(value)
        return original_broadcast(sc, value)

    monkeypatch.setattr(SparkContext, "broadcast", checked_broadcast)
