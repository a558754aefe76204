"""Physical plans stay in the JVM, read only needed columns and push filters."""

import io
from contextlib import redirect_stdout

import pytest

from barworks.plans import prices
from tests.builders import SEVEN_BARS, write_landed

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(prices.yearly_avg_close(spark, sf001))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("line_id" not in s or "line_text" in s for s in schemas)
    assert not any("line_no" in s and "symbol" in s and "file_id" not in s for s in schemas)


def test_header_scan_pushes_its_filter(spark, sf001):
    text = plan_text(prices.filter_bad_records(spark, sf001))
    assert "PushedFilters: [IsNotNull(line_no), EqualTo(line_no,0)" in text


def test_line_is_split_once(spark, sf001):
    text = plan_text(prices.parse_keyed_by_date(spark, sf001))
    physical = text.split("\n\n(")[0]
    line_splits = [seg for seg in text.split("\n(") if "regexp_extract_all" in seg and "line_text" in seg]
    # once for the lines and once for the file headers
    assert len(line_splits) == 2, physical


def test_lines_are_split_after_they_are_shuffled(spark, scratch):
    write_landed(spark, scratch, {1: ("ABC", SEVEN_BARS)})
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = prices.checked(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    split, shuffled = plan.index("Generate"), plan.index("SortMergeJoin")
    assert split < shuffled and "Generate" not in plan[shuffled:]
