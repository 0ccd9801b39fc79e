"""Saves and loads small JSON documents, such as model parameters and quality reports."""

import json

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def save_json(spark: SparkSession, document: dict, path: str) -> None:
    """Write ``document`` as one JSON line to the directory ``path``, overwriting existing data."""
    json_df = spark.range(1, numPartitions=1).select(F.lit(json.dumps(document)))
    json_df.write.mode("overwrite").text(path)


def load_json(spark: SparkSession, path: str) -> dict:
    """Load a document written by ``save_json``."""
    return json.loads(spark.read.text(path).first().value)
