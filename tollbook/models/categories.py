"""Classify contracts using manual labels, to distinguish applications from accounts and bots.

A random forest is trained on behavioural features: which of a contract's functions are called,
how and how often it is called, its outgoing call volume and its storage writes.
"""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    map_from_entries,
    pmod,
    right,
    sequence,
    struct,
    transform,
    when,
)

from tollbook.functions.addresses import canonical_address
from tollbook.functions.paths import segment_count
from tollbook.sources.scratch import materialize, materialize_with_metric

TEST_ADDRESS_SUFFIXES = ("0", "1", "2", "3")
# Number of feature-hashing buckets for function names.
FUNCTION_FEATURES = 256
RANDOM_FOREST_PARAMS = {
    "numTrees": 30,
    "maxDepth": 12,
    "featureSubsetStrategy": "onethird",
    "seed": 11,
}

# Per-call SQL expressions, averaged over each contract's calls to produce features.
CALL_FEATURES = {
    "no_caller": "caller IS NULL",
    "delegated": "trace_type <=> 'DELEGATE'",
    "constructing": "trace_type <=> 'CONSTRUCTOR'",
    "from_l1": "trace_type <=> 'L1_HANDLER'",
    "validating": "endswith(trace_id, '_v')",
    "paying": "endswith(trace_id, '_f')",
    "depth": "depth",
    "log_steps": "log1p(greatest(steps, 0))",
}


def predict_categories(
    calls: DataFrame, diffs: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return ``predicted_category``, ``category`` and ``data_split`` for each called contract.

    The model is fitted on ``train`` labels only; ``test`` contracts are held out by address.
    Predictions are null if there are no training labels.
    """
    split = (
        when(col("category").isNull(), "unlabelled")
        .when(right("contract", lit(1)).isin(*TEST_ADDRESS_SUFFIXES), "test")
        .otherwise("train")
    )
    is_train = col("data_split") == "train"
    labelled = build_contract_features(calls, diffs).join(labels, "contract", "left")
    contracts, n_train = materialize_with_metric(
        labelled.select("contract", split.alias("data_split"), "category", "features"),
        count_if(is_train),
    )
    base_columns = ["contract", "data_split", "category"]
    if not n_train:
        return contracts.select(
            *base_columns, lit(None).cast("string").alias("predicted_category")
        )

    contracts = contracts.withColumn("features", array_to_vector("features"))
    indexer = StringIndexer(inputCol="category", outputCol="label").fit(
        contracts.filter(is_train)
    )
    if len(indexer.labels) == 1:
        return contracts.select(
            *base_columns, lit(indexer.labels[0]).alias("predicted_category")
        )
    model = RandomForestClassifier(**RANDOM_FOREST_PARAMS).fit(
        indexer.transform(contracts.filter(is_train))
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
    )
    return label_converter.transform(model.transform(contracts)).select(
        *base_columns, "predicted_category"
    )


def build_contract_features(calls: DataFrame, diffs: DataFrame) -> DataFrame:
    """Build a fixed-length ``features`` array without nulls for each called contract."""
    edges = materialize(_aggregate_call_edges(calls))
    function_counts = (
        edges.groupBy(
            "contract", pmod(F.hash("function"), FUNCTION_FEATURES).alias("feature")
        )
        .agg(F.sum("n").alias("n"))
        .groupBy("contract")
        .agg(map_from_entries(collect_list(struct("feature", "n"))).alias("served"))
    )
    incoming_stats = edges.groupBy("contract").agg(
        F.sum("n").alias("n_calls"),
        F.count("caller").alias("n_routes"),
        (F.max("last_block") - F.min("first_block")).alias("lifetime"),
        array(*map(F.sum, CALL_FEATURES)).alias("sums"),
    )
    outgoing_stats = edges.groupBy(col("caller").alias("contract")).agg(
        F.sum("n").alias("n_made")
    )
    storage_stats = diffs.groupBy("contract").agg(
        F.sum("updates_per_block").alias("n_updates"),
        avg("updates_per_block").alias("burst"),
    )

    metrics = ["n_calls", "n_routes", "lifetime", "burst"]
    metrics += [f"{count} / n_calls" for count in ("n_routes", "n_made", "n_updates")]
    log_metrics = array(
        *(F.expr(f"log1p(coalesce({metric}, 0))") for metric in metrics)
    )
    joined = incoming_stats.join(function_counts, "contract")
    joined = joined.join(outgoing_stats, "contract", "left").join(
        storage_stats, "contract", "left"
    )
    feature_indices = sequence(lit(0), lit(FUNCTION_FEATURES - 1))
    counts = transform(feature_indices, lambda i: coalesce(col("served")[i], lit(0.0)))
    means = transform(concat("sums", counts), lambda total: total / col("n_calls"))
    return joined.select("contract", concat(log_metrics, means).alias("features"))


def _aggregate_call_edges(calls: DataFrame) -> DataFrame:
    """Count calls as ``n`` and sum their features by contract, caller and function."""
    address_columns = (
        canonical_address(column).alias(column) for column in ("contract", "caller")
    )
    return (
        calls.withColumn("depth", segment_count("trace_id"))
        .groupBy(*address_columns, "function")
        .agg(
            F.count("*").alias("n"),
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
            *(
                F.expr(f"sum(double({expr})) AS {name}")
                for name, expr in CALL_FEATURES.items()
            ),
        )
    )
