"""Category prediction for unknown products, using naive Bayes on character n-grams of names."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, explode, lit, regexp_extract_all

from tillworks.functions.text import fold
from tillworks.operators.matching import unknown_products
from tillworks.scratch import materialize

# Overlapping character 4-grams. A typo affects only the few n-grams that contain it.
_CHAR_NGRAM_PATTERN = r"(?s)(?=(.{4}))."
# Feature hashing retains every n-gram at any vocabulary size; collisions increase past the cap.
_BUCKETS_PER_NGRAM = 8
_MAX_HASH_BUCKETS = 2**20


def classify_unknown_products(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Train on catalogue names and predict a category for each product sold but not listed."""
    unknown = unknown_products(sales, catalog)
    train_df = materialize(_with_char_ngrams(catalog))
    if train_df.isEmpty():
        return unknown.withColumn("categoria_prevista", lit(None).cast("string"))

    indexer = StringIndexer(
        inputCol="categoria", outputCol="label", stringOrderType="alphabetAsc"
    )
    indexer = indexer.fit(train_df)
    num_ngrams = train_df.select(explode("fragments")).distinct().count()
    num_features = min(num_ngrams * _BUCKETS_PER_NGRAM, _MAX_HASH_BUCKETS)
    model = Pipeline(
        stages=[
            HashingTF(
                inputCol="fragments",
                outputCol="features",
                binary=True,
                numFeatures=num_features,
            ),
            NaiveBayes(smoothing=0.1 / _BUCKETS_PER_NGRAM),
            IndexToString(
                inputCol="prediction",
                outputCol="categoria_prevista",
                labels=indexer.labels,
            ),
        ]
    ).fit(indexer.transform(train_df))
    return model.transform(_with_char_ngrams(unknown)).select(
        *unknown.columns, "categoria_prevista"
    )


def _with_char_ngrams(products: DataFrame) -> DataFrame:
    # Padding creates distinct n-grams for the start of a name, which identifies the product type.
    padded = products.withColumn("name", concat(lit("^^"), fold("producto"), lit("$$")))
    return padded.withColumn(
        "fragments", regexp_extract_all("name", lit(_CHAR_NGRAM_PATTERN), 1)
    )
