"""Predict a product's category from its name, brand and price."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockhouse.dimensions import catalogue
from stockhouse.functions.text import or_default, terms
from stockhouse.operators.changes import with_row_index
from stockhouse.operators.joins import lookup_join
from stockhouse.schemas import PRODUCT_ATTRIBUTES
from stockhouse.sources.scratch import materialize, materialize_with_metrics

# Hold out every fifth labelled version to evaluate the model on unseen rows.
HOLD_OUT_EVERY = 5

# Number of hashed features. The model is sent to every task and holds one weight per feature and category.
HASH_WIDTH = 2**16
MAX_WEIGHTS = 2**25


def _feature_terms() -> Column:
    price_band = F.floor(F.log2(F.greatest("base_price", F.lit(1))))
    attribute_terms = F.array(
        F.concat(F.lit("brand "), or_default(F.col("brand"), "")),
        F.format_string("price %s", price_band),
    )
    return F.concat(
        terms(F.lower(or_default(F.col("product_name"), ""))), attribute_terms
    )


def predict_categories(
    products: DataFrame, hash_width: int = HASH_WIDTH, max_weights: int = MAX_WEIGHTS
) -> DataFrame:
    """Return every catalogue product with its ``split`` and the category predicted by naive Bayes.

    Raises ``ValueError`` if the number of categories times ``hash_width`` exceeds ``max_weights``.
    """
    split = (
        F.when(F.col("category").isNull(), "unlabelled")
        .when(F.col("pk_id") % HOLD_OUT_EVERY == 0, "test")
        .otherwise("train")
    )
    base_columns = ["product_id", "split", "category"]
    examples = materialize(
        catalogue(products, *PRODUCT_ATTRIBUTES)
        .withColumn("split", split)
        .select(*base_columns, _feature_terms().alias("clues"))
    )
    training = examples.filter(F.col("split") == "train")
    labels, metrics = materialize_with_metrics(
        with_row_index(training.select("category").distinct(), "label"),
        count=F.count("*"),
    )
    if metrics["count"] * hash_width > max_weights:
        raise ValueError(
            f"{metrics['count']} categories need a smaller hash_width or a larger max_weights"
        )
    if not metrics["count"]:
        null = F.lit(None)
        return examples.select(
            *base_columns,
            null.cast("string").alias("predicted_category"),
            null.cast("double").alias("confidence"),
        )

    hashing_tf = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=hash_width, binary=True
    )
    model = NaiveBayes(smoothing=0.05).fit(
        hashing_tf.transform(lookup_join(training, labels, ["category"], "inner"))
    )
    predictions = model.transform(hashing_tf.transform(examples)).select(
        *base_columns,
        F.col("prediction").cast("bigint").alias("label"),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )
    label_names = labels.withColumnRenamed("category", "predicted_category")
    return lookup_join(predictions, label_names, ["label"]).select(
        *base_columns, "predicted_category", "confidence"
    )
