"""Reports: named lists of metrics computed from shared inputs and written one table each."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagscope.errors import InvalidMetricError
from tagscope.operators.labels import named_categories
from tagscope.operators.metrics import CATEGORY_METRICS, METRIC_NAMES, compute_metric, in_order
from tagscope.operators.videos import video_tag_facts
from tagscope.schemas import COUNTER_COLUMNS
from tagscope.session import materialize, new_run_folder

# Lake columns the metrics read; nothing else is scanned.
LAKE_METRIC_COLUMNS = [
    "id", "tag_pos", "tag", "duration", "source_file", *COUNTER_COLUMNS, "response_id", "item_pos", "category",
]


class LakeMetrics:
    """The metrics of one lake, for any number of reports.

    Video facts, categories and each metric are computed when first asked for,
    and then read from the tables they were written to.
    """

    def __init__(self, lake: DataFrame):
        self._lake = lake.select(*[c for c in LAKE_METRIC_COLUMNS if c in lake.columns])
        self._results: dict[str, DataFrame] = {}

    @cached_property
    def facts(self) -> DataFrame:
        records = self._lake
        if "tag_pos" in records.columns:
            # An element's rows all carry the same record; its first tag's rows are enough to find the current one.
            records = records.where(F.coalesce("tag_pos", F.lit(0)) == 0)
        return materialize(video_tag_facts(self._lake, records, ["duration", *COUNTER_COLUMNS]), "report_facts")

    @cached_property
    def categories(self) -> DataFrame:
        return materialize(named_categories(self._lake), "report_categories")

    def result(self, metric: str) -> DataFrame:
        """One metric's table, in the order the metric states."""
        if metric not in self._results:
            categories = self.categories if metric in CATEGORY_METRICS else None
            self._results[metric] = materialize(compute_metric(metric, self.facts, categories), "report_metrics")
        return in_order(metric, self._results[metric])


def report_table_path(out_dir: str, report_name: str, metric: str) -> str:
    return f"{out_dir.rstrip('/')}/{report_name}/{metric}"


REPORT_FORMATS = ("parquet", "csv")


def export_report(
    lake: DataFrame | LakeMetrics,
    metrics: Sequence[str],
    out_dir: str,
    report_name: str | None = None,
    fmt: str = "parquet",
) -> dict[str, str]:
    """Compute ``metrics`` from the lake and write one table per metric (Parquet, or CSV with a header).

    Names are checked before anything runs: one invalid name raises
    ``InvalidMetricError`` and nothing is written.  The report is named after
    its last metric unless ``report_name`` is given; a metric named twice is
    written once.  Pass the same ``LakeMetrics`` to several reports to compute
    their shared inputs and each metric only once.
    """
    if fmt not in REPORT_FORMATS:
        raise ValueError(f"fmt must be one of {REPORT_FORMATS}")
    metrics = list(metrics)
    invalid = [m for m in metrics if m not in METRIC_NAMES]
    if not metrics or invalid:
        raise InvalidMetricError(f"invalid metric names: {invalid or metrics}")
    name = report_name or metrics[-1]
    metrics = list(dict.fromkeys(metrics))
    shared = lake if isinstance(lake, LakeMetrics) else LakeMetrics(lake)
    written = {}
    for metric in metrics:
        path = report_table_path(out_dir, name, metric)
        writer = shared.result(metric).write.mode("errorifexists")
        if fmt == "csv":
            writer.option("header", "true").csv(path)
        else:
            writer.parquet(path)
        written[metric] = path
    return written


def write_report(spark: SparkSession, metric: str, result: DataFrame, report_name: str | None = None) -> DataFrame:
    """Write one computed metric as a report table in a fresh run folder; return the written table."""
    path = report_table_path(new_run_folder(spark, "reports"), report_name or metric, metric)
    result.write.mode("errorifexists").parquet(path)
    return in_order(metric, spark.read.parquet(path))


def report_requests(requests: DataFrame) -> DataFrame:
    """report_id, report_name, metric_name, position, valid, written for every requested metric.

    A null report name becomes the metric at the report's largest position;
    a name is valid only if it is exactly a metric name; a report is written
    only if all of its names are valid.
    """
    by_report = Window.partitionBy("report_id")
    last_metric = requests.groupBy("report_id").agg(F.max_by("metric_name", "position").alias("__last"))
    valid = F.col("metric_name").isin(METRIC_NAMES)
    return (
        requests.join(last_metric, "report_id", "left")
        .select(
            "report_id",
            F.coalesce("report_name", "__last").alias("report_name"),
            "metric_name",
            "position",
            valid.alias("valid"),
        )
        .withColumn("written", F.min(F.col("valid").cast("int")).over(by_report) == 1)
    )
