"""Unsupervised anomaly scoring for transactions.

Uses a histogram-based outlier score (Goldstein and Dengel, 2012): the negative log-likelihood of
the transaction's type, plus that of each feature conditional on the type.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareledger.functions.columns import array_literal
from fareledger.models import traits
from fareledger.models.traits import Trait
from fareledger.operators.profiling import value_counts_by_column

_KIND = "_kind"


def _surprisal(counts: np.ndarray, code: Column) -> Column:
    """Return a code's negative log-probability in its row of `counts`, with add-one smoothing."""
    smoothed = counts + 1.0
    neg_log_probs = -np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return array_literal(neg_log_probs.ravel().tolist())[code]


def anomaly_scores(transactions: DataFrame) -> DataFrame:
    """Add `anomaly_score`, which is finite and higher for rarer transactions.

    A single pass builds feature histograms with a few hundred bins in total. Scoring is then a
    lookup in array literals, so the transactions are never shuffled.
    """
    txn_type = traits.kind()
    typed_df = transactions.withColumn(_KIND, txn_type.code)
    txn_type = Trait(F.col(_KIND), txn_type.size)
    features = {
        "hour": traits.hour(),
        "amount": traits.amount_log2_bucket(),
        "depletion": traits.depletion(),
        "recipient": traits.recipient(),
        "recipient_change": traits.recipient_change(),
    }
    codes = {"kind": txn_type.code} | {
        name: f.within(txn_type).code for name, f in features.items()
    }
    counts = {"kind": np.zeros((1, txn_type.size))} | {
        name: np.zeros((txn_type.size, feature.size))
        for name, feature in features.items()
    }
    for name, code, count in value_counts_by_column(
        typed_df, codes, "trait", "code"
    ).collect():
        counts[name].flat[code] = count
    score = sum(_surprisal(counts[name], code) for name, code in codes.items())
    return typed_df.withColumn("anomaly_score", score).drop(_KIND)
