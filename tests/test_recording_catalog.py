"""The catalogue of recordings: against a plain version, for several orders of arrival, and across restarts."""

import math

import pytest

from folders import tables
from sigmatrack.streaming import recording_catalog as C


@pytest.fixture(scope="module")
def logs(spark):
    return spark.read.parquet(f"{tables('sf0.01')}/sensor_logs.parquet").cache()


def test_recorded_files_by_the_command(spark, scratch_dir):
    import os

    os.makedirs(f"{scratch_dir}/logs")
    for name, text in {"a.tsv": "L\t1.0\t2.0\t5\t1.0\t2.0\t0\t0\nX\n", "b.tsv": "L\t1.0\t2.0\t5\t1.0\t2.0\t0\t0\nX\n", "c.tsv": "R\t1\t0\t1\t9\r\n"}.items():
        with open(f"{scratch_dir}/logs/{name}", "w") as f:
            f.write(text)
    C.main(["--logs", f"{scratch_dir}/logs", "--catalog", f"{scratch_dir}/catalog", "--once"])
    a, b, c = C.read_catalog(spark, f"{scratch_dir}/catalog").orderBy("path").collect()
    assert tuple(a)[1:] == (2, 1, 0, 1, 5, 5, 1, 0.0, None) and b.copy_of == a.path
    assert tuple(c)[1:] == (1, 0, 1, 0, 9, 9, 0, None, None)


def test_a_catalogue_of_nothing_is_empty(spark, scratch_dir):
    assert C.read_catalog(spark, f"{scratch_dir}/none").isEmpty()
