"""Statistics of a wide vector column. A vector is valid if it has exactly 64 finite elements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from tallyfit.functions.vectors import VectorColumn
from tallyfit.ml.gradient_descent import LinearDescent
from tallyfit.operators import gram, moments
from tallyfit.sources.tables import read_table, create_small_dataframe

WIDTH = 64


def wide_gram_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Gram matrix of the embeddings, as used in least squares."""
    return gram.compute_vector_gram(
        read_table(spark, sf_dir, "embeddings"), "embedding", WIDTH
    )


def wide_vector_moments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean and sample variance of each embedding dimension per class."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    vector = VectorColumn(embeddings, "embedding")
    elements = embeddings.filter(vector.is_valid(WIDTH)).select(
        "label", posexplode(vector.dense()).alias("index", "value")
    )
    return moments.summarize(elements, "value", ["label", "index"]).select(
        "label",
        (col("index") + 1).alias("position"),
        col("n").alias("n_vectors"),
        col("mean").alias("mean_value"),
        moments.variance().alias("var_sample"),
    )


def wide_linear_gd_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a class 0 vs. rest linear probe by gradient descent and return its weights, bias last."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    estimator = LinearDescent(
        featuresCol="embedding", numFeatures=WIDTH, handleInvalid="skip"
    )
    model = estimator.fit(embeddings.withColumn("label", col("label") == 0))
    weights = enumerate([*model.weights, model.bias])
    return create_small_dataframe(spark, weights, "position int, weight double")
