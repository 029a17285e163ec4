"""K-means clustering with MLlib. MLlib is slow to import, so executor code must avoid this module."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import from_json, lit, struct, to_json
from pyspark.sql.types import StructType

from reelmetrics.models.learning import SEED


def cluster(
    points: DataFrame, vector: Column, count: int, label: str, max_iterations: int = 10
) -> tuple[DataFrame, list[list[float]]]:
    """Run k-means on a materialized DataFrame.

    Return the DataFrame with a zero-based cluster id in column ``label``, and the centroids.
    """
    if points.isEmpty():
        # Unless Spark knows the result is empty, a join on the constant label becomes a cross join.
        return points.withColumn(label, lit(0)).filter(lit(False)), []
    features = points.withColumn("features", vector)
    model = KMeans(k=count, predictionCol=label, maxIter=max_iterations, seed=SEED).fit(
        features
    )
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    return model.transform(features).drop("features"), centroids


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector column. ``indices`` must be ascending.

    The vector is parsed from JSON because no built-in function constructs one.
    """
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    return from_json(
        to_json(struct(vector)), StructType().add("vector", VectorUDT())
    ).vector
