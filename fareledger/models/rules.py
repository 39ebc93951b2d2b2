"""Learn a small set of interpretable fraud rules by sequential covering.

A rule is a conjunction of at most one condition each on type, amount, hour and depletion. Each
condition is assigned a bit, so the transactions are scanned once and aggregated to counts per
bitmask. All candidate rules are then scored on those counts.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fareledger.functions.columns import any_of, is_true, all_not_null, sum_columns
from fareledger.functions.numbers import sum_or_zero, sum_where
from fareledger.functions.wallet import is_flagged, is_fraud, is_labelled
from fareledger.models.traits import LAST_TRAINING_STEP
from fareledger.operators.profiling import aggregate_to_rows
from fareledger.schemas import TRANSACTION_TYPES
from fareledger.workspace import checkpoint

UPSTREAM_FLAG = "isFlaggedFraud = 1"

# Beta squared in the F-beta score. Values below 1 favour precision over recall in rule selection.
_RECALL_WEIGHT = 0.25


def _hour_range_condition(start: int, n_hours: int) -> str:
    hour_expr = "pmod(step - 1L, 24)"
    end = (start + n_hours - 1) % 24
    if start <= end:
        return f"{hour_expr} BETWEEN {start} AND {end}"
    return f"{hour_expr} NOT BETWEEN {end + 1} AND {start - 1}"


# Candidate rule conditions as Spark SQL predicates, grouped by feature.
_TYPE_CONDITIONS = [
    *(f"type = '{name}'" for name in TRANSACTION_TYPES),
    "type IN ('TRANSFER', 'CASH_OUT')",
]
_AMOUNT_CONDITIONS = [
    f"amount > {digit * 10**exponent}" for exponent in (4, 5, 6) for digit in (1, 2, 5)
]
_HOUR_CONDITIONS = [
    _hour_range_condition(start, n_hours)
    for n_hours in (3, 6, 9, 12)
    for start in range(0, 24, 3)
]
_DEPLETION_CONDITIONS = [
    "oldbalanceOrg = 0",
    "amount < oldbalanceOrg / 2",
    "amount BETWEEN oldbalanceOrg / 2 AND oldbalanceOrg",
    "amount = oldbalanceOrg",
    "amount <= oldbalanceOrg",
    "amount > oldbalanceOrg",
]
_CONDITION_GROUPS = (
    _TYPE_CONDITIONS,
    _AMOUNT_CONDITIONS,
    _DEPLETION_CONDITIONS,
    _HOUR_CONDITIONS,
)
_CONDITION_BITS = {
    sql: 1 << i
    for i, sql in enumerate(sql for group in _CONDITION_GROUPS for sql in group)
}


def _rule_to_sql(rule: int) -> str:
    return " AND ".join(sql for sql, bit in _CONDITION_BITS.items() if rule & bit)


def _matches_rule(rule: Column | int) -> Column:
    return F.col("met").bitwiseAND(rule) == rule


def _condition_bitmask(conditions: list[str]) -> Column:
    return F.expr(
        " | ".join(f"if({sql}, {_CONDITION_BITS[sql]}L, 0L)" for sql in conditions)
    )


def _count_cases(transactions: DataFrame, last_training_step: int) -> DataFrame:
    """Count rows and frauds per condition bitmask (`met`).

    There are many hour conditions, so they are evaluated after aggregating by step.
    """
    step_counts = (
        transactions.filter(is_labelled() & all_not_null("step"))
        .groupBy(
            "step",
            _condition_bitmask(
                _TYPE_CONDITIONS + _AMOUNT_CONDITIONS + _DEPLETION_CONDITIONS
            ).alias("met"),
            is_true(is_flagged()).alias("upstream"),
        )
        .agg(F.count("*").alias("rows"), F.count_if(is_fraud()).alias("frauds"))
    )
    return step_counts.groupBy(
        F.col("met").bitwiseOR(_condition_bitmask(_HOUR_CONDITIONS)).alias("met"),
        (F.col("step") <= last_training_step).alias("training"),
        "upstream",
    ).agg(*sum_columns(["rows", "frauds"]))


def _find_best_rule(case_counts: DataFrame, remaining_frauds: int) -> Row | None:
    """Return the rule with the highest F-score on `case_counts`, preferring shorter rules on ties."""
    candidates = case_counts.withColumn("rule", F.lit(0).cast("long"))
    for group in _CONDITION_GROUPS:
        choices = F.expr(
            f"array(0L, {', '.join(f'{_CONDITION_BITS[sql]}L' for sql in group)})"
        )
        candidates = (
            candidates.withColumn("choice", F.explode(choices))
            .filter(_matches_rule(F.col("choice")))
            .withColumn("rule", F.col("rule") + F.col("choice"))
        )
    score = F.col("frauds") / (F.col("rows") + _RECALL_WEIGHT * remaining_frauds)
    return (
        candidates.groupBy("rule")
        .agg(*sum_columns(["rows", "frauds"]))
        .filter((F.col("rule") > 0) & (F.col("frauds") > 0))
        .orderBy(score.desc(), F.bit_count("rule"), "rule")
        .first()
    )


def _learn_rules(case_counts: DataFrame, max_rules: int) -> list[int]:
    """Greedily add rules for uncovered cases while the combined F1 score improves."""
    total_frauds = case_counts.agg(sum_or_zero("frauds")).first()[0]
    rules, n_flagged, true_positives = [], 0, 0
    while len(rules) < max_rules and (
        best := _find_best_rule(case_counts, total_frauds - true_positives)
    ):
        previous_score = true_positives / (n_flagged + total_frauds)
        n_flagged = n_flagged + best.rows
        true_positives = true_positives + best.frauds
        if true_positives / (n_flagged + total_frauds) <= previous_score:
            break
        rules.append(best.rule)
        case_counts = case_counts.filter(~_matches_rule(best.rule))
    return rules


def mine_rules(
    transactions: DataFrame,
    max_rules: int = 5,
    last_training_step: int = LAST_TRAINING_STEP,
) -> DataFrame:
    """Learn rules on steps through `last_training_step` and evaluate them on later labelled rows.

    `condition` is a SQL predicate that can be passed to `transactions.where`. `flagged`, `caught`,
    `precision` and `recall` describe that rule alone; the `combined_` metrics cover it and all
    preceding learned rules. Rule 0 is the upstream flag, included as a baseline.
    """
    case_counts = checkpoint(_count_cases(transactions, last_training_step))
    rules = _learn_rules(case_counts.filter("training"), max_rules)

    def build_metrics(
        condition: str, rule_match: Column, combined_match: Column
    ) -> dict[str, Column]:
        true_positives = sum_where(rule_match, "frauds")
        combined_true_positives = sum_where(combined_match, "frauds")
        return {
            "condition": F.lit(condition),
            "flagged": sum_where(rule_match, "rows"),
            "caught": true_positives,
            "precision": F.try_divide(true_positives, sum_where(rule_match, "rows")),
            "recall": F.try_divide(true_positives, F.sum("frauds")),
            "combined_precision": F.try_divide(
                combined_true_positives, sum_where(combined_match, "rows")
            ),
            "combined_recall": F.try_divide(combined_true_positives, F.sum("frauds")),
        }

    metrics = {0: build_metrics(UPSTREAM_FLAG, F.col("upstream"), F.col("upstream"))}
    for i, rule in enumerate(rules, start=1):
        metrics[i] = build_metrics(
            _rule_to_sql(rule),
            _matches_rule(rule),
            any_of(map(_matches_rule, rules[:i])),
        )
    return aggregate_to_rows(case_counts.filter(~F.col("training")), "rule", metrics)
