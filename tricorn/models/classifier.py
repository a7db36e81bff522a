"""Training, persistence and evaluation of binary classifiers over named feature columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from tricorn.plans.rows import aggregate, repartition_deterministically
from tricorn.plans.storage import materialize

# Scores are rounded to this many decimal places to bound the number of points on the ROC curve.
CURVE_DIGITS = 5


def train(
    examples: DataFrame,
    key_col: str,
    feature_cols: Sequence[str],
    estimator: Estimator,
    path: str,
) -> Transformer:
    """Fit ``estimator`` to the boolean ``label`` column and save the model to a new ``path``.

    ``key_col`` identifies each example. If either class is missing, the model predicts the
    smoothed positive rate for every row. Returns the last stage of the fitted pipeline.
    """
    train_df = examples.selectExpr(key_col, *feature_cols, "double(label) AS label")
    train_table = materialize(train_df, positives="count_if(label = 1)")
    positives = train_table.stats["positives"]
    if 0 < positives < train_table.rows:
        stages = [
            VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
            estimator,
        ]
    else:
        base_rate = (positives + 1) / (train_table.rows + 2)
        stages = [
            SQLTransformer(statement=f"SELECT *, {base_rate!r}D AS score FROM __THIS__")
        ]
    model = Pipeline(stages=stages).fit(
        repartition_deterministically(train_table, [key_col])
    )
    model.save(path)
    train_table.release()
    return model.stages[-1]


def score(df: DataFrame, path: str) -> DataFrame:
    """Add ``score``, the positive-class probability from the model saved at ``path``."""
    scored = PipelineModel.load(path).transform(df)
    if "score" not in scored.columns:
        scored = scored.withColumn("score", vector_to_array(scored["probability"])[1])
    return scored.select(*df.columns, "score")


def quality(scored: DataFrame) -> DataFrame:
    """Return one row of ``examples, roc_auc, log_loss`` for ``score`` against boolean ``label``."""
    threshold_stats = aggregate(
        scored.selectExpr("*", f"round(score, {CURVE_DIGITS}) AS threshold"),
        ["threshold"],
        yes="double(count_if(label))",
        no="double(count_if(NOT label))",
        loss="sum(-ln(greatest(IF(label, score, 1 - score), 1e-15)))",
    )
    return aggregate(
        threshold_stats.selectExpr(
            "*", "sum(no) OVER (ORDER BY threshold) - no / 2 AS beaten"
        ),
        [],
        examples="bigint(coalesce(sum(yes + no), 0))",
        roc_auc="try_divide(sum(yes * beaten), sum(yes) * sum(no))",
        log_loss="sum(loss) / sum(yes + no)",
    )
