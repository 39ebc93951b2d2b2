"""A fraud classifier trained on labelled transactions."""

from datetime import datetime, timezone

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareledger.functions.wallet import is_flagged, is_fraud, is_labelled
from fareledger.models import traits
from fareledger.models.traits import LAST_TRAINING_STEP, Trait
from fareledger.operators.profiling import aggregate_to_rows
from fareledger.sources.literal import literal_table
from fareledger.sources.parquet import write_parquet
from fareledger.wallet.detection import detection_aggregates
from fareledger.workspace import checkpoint

REPORTED_THRESHOLDS = (0.1, 0.25, 0.5)

_REG_PARAM = 1e-4
# The loss is convex, so the optimiser always converges to this tolerance.
_TOLERANCE = 1e-6
_NO_ITERATION_LIMIT = 2**31 - 1


def _build_features() -> dict[str, Trait]:
    """Build features using only data available before a transaction is executed."""
    txn_type = traits.kind()
    depletion = traits.depletion()
    return {
        "_kind": txn_type,
        "_hour": traits.hour(),
        "_amount": traits.amount_log2_bucket(),
        "_depletion": depletion,
        "_depletion_by_kind": depletion.within(txn_type),
        "_recipient_by_kind": traits.recipient().within(txn_type),
    }


def _categorical_columns(features: dict[str, Trait]) -> list[Column]:
    """Return feature codes with cardinality metadata, so encoding does not depend on the data."""
    return [
        feature.code.alias(
            name, metadata={"ml_attr": {"type": "nominal", "num_vals": feature.size}}
        )
        for name, feature in features.items()
    ]


def _with_features(indexed_df: DataFrame, input_cols: list[str]) -> DataFrame:
    one_hot_cols = [f"{name}_one_hot" for name in input_cols]
    encoder = OneHotEncoder(
        inputCols=input_cols, outputCols=one_hot_cols, dropLast=False
    ).fit(indexed_df)
    assembler = VectorAssembler(inputCols=one_hot_cols, outputCol="features")
    return assembler.transform(encoder.transform(indexed_df))


def train(transactions: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on the labelled transactions.

    The input is scanned once to count rows per combination of features and label. The optimiser
    then iterates over those weighted combinations, which is equivalent to fitting on the raw rows.
    """
    features = _build_features()
    counts = (
        transactions.filter(is_labelled())
        .groupBy(
            *_categorical_columns(features), is_fraud().cast("double").alias("label")
        )
        .agg(F.count("*").cast("double").alias("weight"))
    )
    # A pseudocount of 0.5 per label keeps the fit defined when a label never occurs.
    prior = [
        {**dict.fromkeys(features, 0), "label": label, "weight": 0.5}
        for label in (0.0, 1.0)
    ]
    train_df = counts.union(
        literal_table(transactions.sparkSession, prior, counts.schema)
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=_REG_PARAM,
        tol=_TOLERANCE,
        maxIter=_NO_ITERATION_LIMIT,
    )
    return regression.fit(_with_features(checkpoint(train_df), list(features)))


def score(model: LogisticRegressionModel, transactions: DataFrame) -> DataFrame:
    """Add `fraud_score`, the predicted probability of fraud."""
    features = _build_features()
    indexed_df = transactions.select("*", *_categorical_columns(features))
    scored_df = model.transform(_with_features(indexed_df, list(features)))
    return scored_df.select(
        *transactions.columns, vector_to_array("probability")[1].alias("fraud_score")
    )


def compare_with_flag(scored_df: DataFrame) -> DataFrame:
    """Precision and recall on labelled rows, of the upstream flag and of a few score thresholds."""
    detectors = {"upstream flag": is_flagged()} | {
        f"fraud_score >= {threshold}": F.col("fraud_score") >= threshold
        for threshold in REPORTED_THRESHOLDS
    }
    metrics = {
        name: detection_aggregates(predicate) for name, predicate in detectors.items()
    }
    return aggregate_to_rows(scored_df.filter(is_labelled()), "detector", metrics)


def train_and_score(
    transactions: DataFrame, folder: str, last_training_step: int = LAST_TRAINING_STEP
) -> DataFrame:
    """Train on steps through `last_training_step` and score all later ones with the saved model.

    Each call creates a versioned subdirectory of `folder` containing the model and an evaluation
    table comparing it with the upstream flag. Previous versions are retained.
    """
    version_dir = f"{folder}/fraud_model-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    train(transactions.filter(F.col("step") <= last_training_step)).save(
        f"{version_dir}/model"
    )
    test_df = transactions.filter(F.col("step") > last_training_step)
    scored_df = score(LogisticRegressionModel.load(f"{version_dir}/model"), test_df)
    write_parquet(compare_with_flag(scored_df), f"{version_dir}/evaluation")
    return scored_df
