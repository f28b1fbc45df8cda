"""Predict missing customer sectors, since a null hierarchy level excludes a customer from the bridge."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession

from revspan.functions.columns import all_not_null
from revspan.functions.money import ratio
from revspan.operators.relational import aggregate, sums
from revspan.prediction.results import store_results
from revspan.sources.folders import materialize
from revspan.sources.inputs import read_billing_lines
from revspan.sources.warehouse import Warehouse

# Each entry defines one categorical feature: a customer attribute or a purchased product.
FEATURE_COLUMNS = (
    ("customer_size",),
    ("customer_type",),
    ("is_organic",),
    ("anon_sic_section",),
    ("client_business_type",),
    ("region",),
    ("service_line", "subservice"),
)
# Number of feature hashing buckets, which bounds the model size and each customer's feature list.
NUM_HASH_FEATURES = 2**16
# Hold out about 3/16 of the customers with a known sector for evaluation.
HOLDOUT_CONDITION = "left(md5(customer_name), 1) IN ('0', '1', '2')"


def _hashed_feature_expr(names: tuple[str, ...]) -> str:
    return f"IF({all_not_null(names)}, string(pmod(hash('{names[0]}', {', '.join(names)}), {NUM_HASH_FEATURES})), NULL)"


def build_customer_features(source: DataFrame) -> DataFrame:
    """Return each named customer's hashed features (``traits``) and most frequent sector (``known_sector``), if any."""
    columns = [name for names in FEATURE_COLUMNS for name in names]
    customer_lines = source.filter("customer_name IS NOT NULL")
    line_counts = materialize(
        aggregate(
            customer_lines,
            ["customer_name", "customer_sector", *columns],
            "count(*) AS lines",
        )
    )
    sector_counts = aggregate(
        line_counts.filter("customer_sector != ''"),
        ["customer_name", "customer_sector"],
        *sums("lines"),
    )
    sectors = aggregate(
        sector_counts,
        ["customer_name"],
        "min(struct(-lines, customer_sector)).customer_sector AS known_sector",
    )
    features = line_counts.selectExpr(
        "customer_name",
        f"explode(array({', '.join(map(_hashed_feature_expr, FEATURE_COLUMNS))})) AS trait",
    )
    # Append a constant 'customer' token so the model has a feature even if all the others are null.
    customers = aggregate(
        features,
        ["customer_name"],
        "array_append(collect_set(trait), 'customer') AS traits",
    )
    return customers.join(sectors, "customer_name", "left")


def predict_sectors(customers: DataFrame) -> DataFrame:
    """Train a naive Bayes model and return ``predicted_sector`` for holdout customers and those with no sector."""
    train_condition = f"known_sector IS NOT NULL AND NOT {HOLDOUT_CONDITION}"
    train_df = customers.filter(train_condition)
    inference_df = customers.filter(f"NOT ({train_condition})")
    if train_df.isEmpty():
        return inference_df.selectExpr(
            "customer_name", "known_sector", "CAST(NULL AS STRING) AS predicted_sector"
        )
    stages = [
        StringIndexer(
            inputCol="known_sector", outputCol="label", stringOrderType="alphabetAsc"
        ),
        CountVectorizer(inputCol="traits", outputCol="features"),
        NaiveBayes(smoothing=0.5),
    ]
    indexer, vectorizer, classifier = Pipeline(stages=stages).fit(train_df).stages
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_sector",
        labels=list(indexer.labelsArray[0]),
    )
    predictions = label_decoder.transform(
        classifier.transform(vectorizer.transform(inference_df))
    )
    return predictions.selectExpr("customer_name", "known_sector", "predicted_sector")


def missing_sector_prediction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict sectors from customers' other attributes and purchases, and store the holdout accuracy."""
    predictions = materialize(
        predict_sectors(
            materialize(build_customer_features(read_billing_lines(spark, data_dir)))
        )
    )
    accuracy_expr = ratio(
        "count_if(predicted_sector = known_sector)", "count(known_sector)"
    )
    metrics = aggregate(
        predictions,
        [],
        "count(known_sector) AS held_out",
        f"{accuracy_expr} AS accuracy",
    )
    store_results(Warehouse(spark, output), sector_quality=metrics)
    return predictions
