"""The command line runs the batch jobs with explicit locations."""

import os

import pyarrow.parquet as pq
import pytest

from barworks.__main__ import main
from tests.builders import SEVEN_BARS, write_landed, write_records


def test_jobs_from_the_command_line(spark, scratch, capsys):
    landed = os.path.join(scratch, "landed")
    write_landed(spark, landed, {1: ("ABC", SEVEN_BARS)})
    assert main(["yearly-averages", "--input", landed, "--output", os.path.join(scratch, "y")]) == 0
    assert '"rows": 3' in capsys.readouterr().out
    assert main(["swing-report", "--input", landed, "--output", os.path.join(scratch, "s")]) == 0
    assert main(["ingest", "--input", landed, "--output", os.path.join(scratch, "i")]) == 0
    assert '"rows": 7' in capsys.readouterr().out.splitlines()[-1]


def test_join_merge_reports_counts(spark, scratch, capsys):
    import datetime as dt

    t0 = dt.datetime(2024, 1, 1)
    folder = os.path.join(scratch, "records")
    write_records(spark, folder, [(1, "A", {"a": "1"}, t0), (2, "B", {"b": "1"}, t0)],
                  [(10, "A", {"a": "2"}, t0, "desk")])
    assert main(["join-merge", "--input", folder, "--output", os.path.join(scratch, "j")]) == 0
    out = capsys.readouterr().out
    assert '"inner_rows": 1' in out and '"unmatched_rows": 1' in out and '"left_rows": 2' in out


@pytest.mark.parametrize("args", [
    ["yearly-averages", "--input", "somewhere"],
    ["stream-quotes", "--topic", "quotes", "--output", "out", "--checkpoint", "state"],
])
def test_locations_are_required(args):
    with pytest.raises(SystemExit):
        main(args)
