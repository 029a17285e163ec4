"""Stage three: export the published CSV datasets as JSON records."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, count, count_if, inline, isnull, lit, struct

from reelmetrics.operators.relational import union_all
from reelmetrics.plans.datasets import DATASETS, control_total
from reelmetrics.session import run_concurrently
from reelmetrics.sources import files
from reelmetrics.sources.published import publish_json, read_published_csv
from reelmetrics.sources.tables import empty_table

logger = logging.getLogger(__name__)


def export_json(spark: SparkSession, reports_dir: str, exports_dir: str) -> DataFrame:
    """Export every published dataset as JSON; one that is empty or missing gives an empty export.

    Returns, per dataset and field, the records, nulls and control total found in the export.
    """
    if files.join_path(reports_dir) == files.join_path(exports_dir):
        raise ValueError(f"The exports would replace the reports in {reports_dir}.")

    def export_dataset(name: str) -> DataFrame:
        source_path = files.join_path(reports_dir, name)
        schema = DATASETS[name].schema
        if files.exists(spark, source_path):
            df = read_published_csv(spark, source_path, schema)
        else:
            df = empty_table(spark, schema)
        metrics = Observation()
        exported = publish_json(
            df.observe(metrics, count("*").alias("records")),
            files.join_path(exports_dir, name),
        )
        if metrics.get["records"]:
            logger.info("%s: %d records exported", name, metrics.get["records"])
        else:
            logger.warning(
                "%s: 0 records exported, as %s is empty or missing", name, source_path
            )
        return _build_reconciliation(name, exported)

    return union_all(run_concurrently(spark, export_dataset, DATASETS))


def _build_reconciliation(name: str, df: DataFrame) -> DataFrame:
    field_metrics = [
        struct(
            lit(field).alias("field_name"),
            count("*").alias("record_count"),
            count_if(isnull(field)).alias("null_count"),
            control_total(df, field).alias("field_total"),
        )
        for field in df.columns
    ]
    return df.agg(array(*field_metrics).alias("fields")).select(
        lit(name).alias("dataset"), inline("fields")
    )
