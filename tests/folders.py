"""Where the tables for the tests are."""

import os

DATA_DIR = os.environ["TEST_DATA_DIR"]


def tables(scale: str) -> str:
    """Folder of one scale's tables: 'sf0.001', 'sf0.01', 'sf0.1' or 'odd'."""
    return os.path.join(DATA_DIR, scale)
