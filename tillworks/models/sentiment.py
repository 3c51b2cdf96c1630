"""Binary sentiment classification of reviews, using naive Bayes on bag-of-words features."""

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count_if,
    isnotnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

from tillworks.functions.clock import parse_date
from tillworks.functions.text import fold
from tillworks.operators.reviews import deduplicate_reviews
from tillworks.scratch import materialize

# Matches from a Spanish negation word (accents stripped) to the end of its clause.
_NEGATED_CLAUSE = r"\b(?:no|ni|nunca|jamas|tampoco|sin)\b[^.,;:!?\n]*"
_WORD_OR_EMOJI = r"\p{L}+|\p{So}"


def review_sentiment(
    reviews: DataFrame, cutoff: date, num_features: int = 2**16
) -> DataFrame:
    """Predict the probability that each review is positive, training on labels before `cutoff`.

    Training uses balanced class weights because negative reviews are the minority class.
    """
    is_training = parse_date("fecha_review") < cutoff
    deduplicated = deduplicate_reviews(
        reviews.filter(isnotnull("review_cliente")),
        "review_cliente",
        when(is_training, col("es_positivo").cast("double")).alias("label"),
    )
    tokenized = deduplicated.withColumn("text", fold("review_cliente")).withColumn(
        "words", _tokenize_with_negation("text")
    )
    # Use binary term frequencies so that a few very long reviews cannot dominate a word's weight.
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_features, binary=True
    )
    features_df = materialize(
        hashing_tf.transform(tokenized).select("resena_id", "label", "features")
    )
    return _with_probability(features_df).select(
        "resena_id",
        isnotnull("label").alias("entrenamiento"),
        "probabilidad",
        (col("probabilidad") > 0.5).alias("prediccion"),
    )


def _with_probability(features_df: DataFrame) -> DataFrame:
    is_positive = col("label") == 1
    train_df = features_df.filter(isnotnull("label"))
    num_positive, num_negative = train_df.agg(
        count_if(is_positive), count_if(~is_positive)
    ).first()
    if not (num_positive and num_negative):
        return features_df.withColumn(
            "probabilidad", lit((num_positive + 1) / (num_positive + num_negative + 2))
        )

    class_weight = (
        (num_positive + num_negative)
        / 2
        / when(is_positive, num_positive).otherwise(num_negative)
    )
    model = NaiveBayes(weightCol="weight").fit(
        train_df.withColumn("weight", class_weight)
    )
    return model.transform(features_df).withColumn(
        "probabilidad", vector_to_array("probability")[1]
    )


def _tokenize_with_negation(text_col: str) -> Column:
    """Tokenize normalised text, marking negated words so 'no es nada bueno' is not positive."""
    plain = regexp_replace(text_col, _NEGATED_CLAUSE, " ")
    negated = array_join(regexp_extract_all(text_col, lit(_NEGATED_CLAUSE), 0), " ")
    plain_words, negated_words = (
        regexp_extract_all(part, lit(_WORD_OR_EMOJI), 0) for part in (plain, negated)
    )
    return concat(
        plain_words, transform(negated_words, lambda w: concat(lit("no "), w))
    )
