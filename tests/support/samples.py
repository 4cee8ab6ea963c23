"""Locate sample databases in the ``TEST_DATA_DIR`` directory."""

import os

import pytest


def sample_database(name="sf0.001"):
    """Return the path to a sample database, or skip the test if ``TEST_DATA_DIR`` is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name a folder of sample databases.")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
