"""Instrumentation that records the final plan and operator metrics of DataFrame writes."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

# Spark metrics to report, mapped to their display labels.
_METRIC_LABELS = {
    "numOutputRows": "rows",
    "filesSize": "file bytes",
    "scanTime": "scan ms",
    "pipelineTime": "task ms",
    "shuffleRecordsWritten": "shuffled rows",
    "dataSize": "bytes",
    "peakMemory": "peak bytes",
    "spillSize": "spilled bytes",
}


class Operator(NamedTuple):
    depth: int
    name: str
    metrics: dict[str, int]

    def __str__(self) -> str:
        metrics_text = ", ".join(
            f"{label}={value}" for label, value in self.metrics.items()
        )
        return f"{'  ' * self.depth}{self.name}  {metrics_text}".rstrip()


@dataclass(frozen=True)
class Execution:
    """The plan, timings and metrics of one query execution.

    Operators that feed a sort run twice, once for range sampling, and their metrics include both passes.
    """

    planning_seconds: float
    execution_seconds: float
    operators: list[Operator]
    plan: str

    @property
    def row_count(self) -> int:
        return self.operators[0].metrics["rows"]

    def scanned(self, label: str) -> int:
        """Sum a metric, such as ``rows`` or ``file bytes``, over all scan operators."""
        return sum(
            operator.metrics.get(label, 0)
            for operator in self.operators
            if operator.name.startswith("Scan")
        )

    def __str__(self) -> str:
        operators = "\n".join(map(str, self.operators))
        return (
            f"Rows: {self.row_count}\n"
            f"Planning time: {self.planning_seconds:.3f} s\n"
            f"Execution time: {self.execution_seconds:.3f} s\n"
            f"Read: {self.scanned('rows')} rows from {self.scanned('file bytes')} bytes of files\n\n"
            f"== Operator Metrics ==\n{operators}\n\n{self.plan}"
        )


_recorded_executions: ContextVar[list[Execution] | None] = ContextVar(
    "recorded_executions", default=None
)


@contextmanager
def recording() -> Iterator[list[Execution]]:
    """Record an ``Execution`` for every intermediate table and report written inside the block."""
    executions: list[Execution] = []
    token = _recorded_executions.set(executions)
    try:
        yield executions
    finally:
        _recorded_executions.reset(token)


def run_write(rows: DataFrame, write: Callable[[DataFrame], None]) -> None:
    """Call ``write`` on ``rows``, capturing the execution if recording is active."""
    if (executions := _recorded_executions.get()) is None:
        write(rows)
    else:
        executions.append(execute(rows, write))


def discard(rows: DataFrame) -> None:
    rows.write.format("noop").mode("append").save()


def execute(rows: DataFrame, write: Callable[[DataFrame], None] = discard) -> Execution:
    """Execute the query through ``write`` and return the plan and metrics of that run.

    A writer would replan the query without exposing its plan, so it is given this plan's output RDD instead.
    """
    spark = rows.sparkSession
    query = rows._jdf.queryExecution()
    started_at = time.perf_counter()
    plan = query.executedPlan()
    planned_at = time.perf_counter()
    write(
        DataFrame(
            spark._jsparkSession.internalCreateDataFrame(
                query.toRdd(), rows._jdf.schema(), False
            ),
            spark,
        )
    )
    return Execution(
        planned_at - started_at,
        time.perf_counter() - planned_at,
        _collect_operators(plan, 0),
        formatted_plan(rows),
    )


def formatted_plan(rows: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


def _collect_operators(node, depth: int) -> list[Operator]:
    name = node.nodeName().strip()
    if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
        return _collect_operators(
            node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan(), depth
        )
    metrics = node.metrics()
    children = node.children()
    metric_keys = metrics.keys().mkString(",").split(",")
    metric_values = {
        label: metrics.apply(key).value()
        for key, label in _METRIC_LABELS.items()
        if key in metric_keys
    }
    subtrees = [
        _collect_operators(children.apply(i), depth + 1) for i in range(children.size())
    ]
    # Sorts, windows and projections have no row count metric because they output every input row.
    row_count = metric_values.get("shuffled rows") or sum(
        subtree[0].metrics["rows"] for subtree in subtrees
    )
    if name in ("TakeOrderedAndProject", "GlobalLimit"):
        row_count = min(row_count, node.limit())
    return [
        Operator(depth, name, {"rows": row_count, **metric_values}),
        *(op for subtree in subtrees for op in subtree),
    ]
