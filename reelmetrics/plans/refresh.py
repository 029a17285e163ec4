"""Run all three stages in order, resuming at the first one whose output is not up to date."""

import hashlib
import itertools
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelmetrics.operators.relational import checksum
from reelmetrics.plans.analysis import analyze
from reelmetrics.plans.datasets import DATASETS
from reelmetrics.plans.export import export_json
from reelmetrics.plans.preprocess import preprocess
from reelmetrics.sources import files

logger = logging.getLogger(__name__)

Stage = Callable[[SparkSession, str, str], object]

_MOST_FILES_LISTED_HERE = 500


def full_refresh(spark: SparkSession, delivery_dir: str, output_dir: str) -> DataFrame:
    """Build ``tables``, ``reports`` and ``exports`` under ``output_dir`` from a CSV delivery.

    Stages exchange data only through these directories. Returns the exported tag preferences.
    """
    tables_dir, reports_dir, exports_dir = (
        files.join_path(output_dir, name) for name in ("tables", "reports", "exports")
    )
    run_stage_if_needed(spark, preprocess, delivery_dir, tables_dir)
    run_stage_if_needed(spark, analyze, tables_dir, reports_dir)
    run_stage_if_needed(spark, export_json, reports_dir, exports_dir)
    name = "tag_rating_preference"
    return spark.read.json(
        files.join_path(exports_dir, name), schema=DATASETS[name].schema
    )


def run_stage_if_needed(
    spark: SparkSession, stage: Stage, source: str, target: str
) -> None:
    """Run a stage unless its completion marker matches the current input and output.

    The marker is written last and holds fingerprints of the source and target files. Partial or
    corrupt output, or changed input, causes a mismatch, and the stage overwrites its output.
    """
    marker_path = f"{target}.finished"
    source_hash = _fingerprint_files(spark, source)
    if (
        files.read_text(spark, marker_path)
        == f"{source_hash} {_fingerprint_files(spark, target)}"
    ):
        logger.info("%s is up to date", target)
        return
    stage(spark, source, target)
    files.write_text(
        spark, marker_path, f"{source_hash} {_fingerprint_files(spark, target)}"
    )


def _fingerprint_files(spark: SparkSession, path: str) -> str:
    """Hash all file names, sizes and modification times, using Spark for large listings."""
    listing = list(
        itertools.islice(files.list_files(spark, path), _MOST_FILES_LISTED_HERE + 1)
    )
    if len(listing) <= _MOST_FILES_LISTED_HERE:
        return hashlib.sha256(repr(sorted(listing)).encode()).hexdigest()
    file_metadata = spark.read.load(path, "binaryFile", recursiveFileLookup=True).drop(
        "content"
    )
    return checksum(file_metadata)
