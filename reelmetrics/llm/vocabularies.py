"""Locate and read tokenizer files. Each file is read once and broadcast to the executors."""

import os

from pyspark.sql import SparkSession

from reelmetrics.sources import files


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the file's path in ``directory``, which defaults to the local ``$TOKENIZER_DIR``."""
    return files.join_path(
        directory or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}", filename
    )


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """Read a tokenizer file from any file system that Spark can access."""
    content = files.read_text(spark, path)
    if content is None:
        raise FileNotFoundError(path)
    return content
