"""Product clusters from the words of product names.

Names are normalised (NFKC, lower case, single spaces), split into
alphabetic words, weighted by inverse document frequency across products,
scaled to unit length and clustered with MLlib's k-means. Equal
normalised names give equal vectors and so always share a cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.functions.text import normalize_name


def name_clusters(products: DataFrame, k: int = 20, seed: int = 7) -> DataFrame:
    """``(product_id, cluster)`` for every product, cluster in ``0 .. k-1``.

    Words are hashed into at least sixteen times as many slots as there are
    distinct words, so that few share one however large the catalogue is.
    """
    named = products.where(F.col("product_id").isNotNull()).select(
        "product_id", F.coalesce(normalize_name(F.col("product_name")), F.lit("")).alias("name")
    )
    words = named.select(F.explode(F.regexp_extract_all("name", F.lit(r"\p{L}+"), F.lit(0)))).distinct().count()
    num_features = max(1 << 14, 1 << (16 * words).bit_length())
    stages = [
        RegexTokenizer(inputCol="name", outputCol="words", pattern=r"\p{L}+", gaps=False, toLowercase=False),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="tfidf"),
        Normalizer(inputCol="tfidf", outputCol="vec", p=2.0),
        KMeans(featuresCol="vec", predictionCol="cluster", k=k, seed=seed, maxIter=40),
    ]
    model = Pipeline(stages=stages).fit(named)
    return model.transform(named).select("product_id", F.col("cluster").cast("int"))
