"""Log files as numbered lines, also where a file is read in several pieces."""

import pytest

from sigmatrack.sources.logs import read_sensor_log


@pytest.mark.parametrize("piece", ["128m", "700"])
def test_lines_are_numbered_by_file(spark, tmp_path, piece):
    files = {
        "a.txt": [f"L\t{i}\t{'x' * (i % 50)}" for i in range(300)],
        "b.txt": ["", "R\t1\r", "", "ü 梦", ""],
        "c d.txt": ["y" * 2500, "z", "y" * 900],
        "empty.txt": [],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    (tmp_path / "open.txt").write_bytes(b"1\n2")  # no line feed at the end
    files["open.txt"] = ["1", "2"]
    want = {(name.replace(" ", "%20"), i): line for name, lines in files.items() for i, line in enumerate(lines, 1)}
    spark.conf.set("spark.sql.files.maxPartitionBytes", piece)
    try:
        read = read_sensor_log(spark, str(tmp_path))
        got = [(r.path.rsplit("/", 1)[1], r.line_no, r.value) for r in read.collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == len(want) and {(n, i): v for n, i, v in got} == want

    stream = read_sensor_log(spark, str(tmp_path), streaming=True)
    query = stream.writeStream.format("memory").queryName("lines_of_logs").trigger(availableNow=True).start()
    query.awaitTermination()
    assert {(r.path.rsplit("/", 1)[1], r.line_no): r.value for r in spark.table("lines_of_logs").collect()} == want
