"""Jobs leave their rows in the result tables that dashboards read, and replace what stood there before."""

import glob
import os

import pytest

from shoplens import jobs
from shoplens.session import checkpoint_root


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("job,table", [
    
    
    (jobs.ad_log_rejects, jobs.REJECTED_LINES_TABLE),
])
def test_the_table_holds_the_rows_of_the_last_run(spark, data_dir, job, table):
    job(spark, os.path.join(data_dir, "odd"))
    result = _rows(job(spark, os.path.join(data_dir, "sf0.001")))
    assert result and _rows(spark.table(table)) == result


def test_click_lines_are_published_as_text(spark, data_dir):
    folders = os.path.join(checkpoint_root(spark).removeprefix("file:"), "shoplens", "click_lines", "*")
    before = set(glob.glob(folders))
    lines = jobs.ad_click_lines(spark, os.path.join(data_dir, "sf0.001"))
    (folder,) = set(glob.glob(folders)) - before
    assert _rows(spark.read.text(folder)) == _rows(lines.select("value"))
