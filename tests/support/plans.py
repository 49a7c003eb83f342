"""Helpers for inspecting Spark physical plans."""

import re
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameWriter


@contextmanager
def noting_writes():
    """Yield a list that records every DataFrame written within the context."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer, rows):
        written_dfs.append(rows)
        original_init(writer, rows)

    with patch.object(DataFrameWriter, "__init__", recording_init):
        yield written_dfs


def physical_plan(rows):
    """Return the output of ``rows.explain("formatted")`` as a string."""
    explain = rows.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(rows._jdf.queryExecution(), "formatted")


def find_plan_operators(rows, operator_name):
    """Return the description of each physical plan operator matching ``operator_name``."""
    return re.findall(
        rf"^\(\d+\) {operator_name}\b.*?(?=\n\n)", physical_plan(rows), re.M | re.S
    )


def collect_shuffle_metrics(rows):
    """Execute a non-adaptive plan and return the columns and row count of each shuffle."""
    execution = rows.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    shuffles, nodes = [], [execution.executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            row_count = node.metrics().apply("shuffleRecordsWritten").value()
            shuffles.append((list(node.schema().fieldNames()), row_count))
        nodes += (node.children().apply(i) for i in range(node.children().size()))
    return shuffles
