"""Package distribution to the executors' Python workers."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

from reelmetrics.sources import files
from reelmetrics.sources.scratch import get_shared_folder

_PACKAGE_DIR = Path(__file__).resolve().parent
_registered_contexts = WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Make the package importable on executors. Repeat calls on a SparkContext are no-ops."""
    sc = spark.sparkContext
    # A package imported from an archive was already distributed with --py-files.
    if sc in _registered_contexts or not _PACKAGE_DIR.is_dir():
        return
    _registered_contexts.add(sc)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
    folder = files.TemporaryFolder(spark, get_shared_folder(spark))
    path = files.join_path(folder.uri, f"{_PACKAGE_DIR.name}-sources.zip")
    files.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
