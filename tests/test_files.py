"""Exports, saved-model layout and the samples store survive their round trips."""

import os

from pyspark.sql import functions as F

from gaussfit.operators import models
from gaussfit.sources.predictions import check_separate

import pytest


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_overlapping_paths_are_rejected():
    with pytest.raises(ValueError):
        check_separate("/a/b", "/a/b/c")
    check_separate("/a/b", "/a/bc")
