"""Spark ML linear models over token and numeric features.

Features come from `tokens`, an array of strings such as words or "column=value", and from numeric columns at roughly
unit scale. Unseen tokens and null numeric values are ignored, so every row gets a prediction.
"""

import math
from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    exp,
    expr,
    lit,
    split,
    unwrap_udt,
    zeroifnull,
)

from wardflow.sources.scratch import materialize

# Number of feature hashing buckets. This bounds the size of the model sent to each executor without dropping tokens.
NUM_FEATURES = 1 << 18
EXAMPLES_PER_TASK = 50_000


def category_tokens(**categories: str) -> Column:
    """Build the `tokens` column from categorical features given as SQL expressions. Null is its own category."""
    tokens = ", ".join(
        f"concat_ws('=', '{name}', string({value}))"
        for name, value in categories.items()
    )
    return expr(f"array({tokens}) as tokens")


def scale_days_between(start: str, end: str, longest: int) -> Column:
    """Scale the days between two timestamps from -2 (zero days) to 2 (`longest` or more); null if `end` < `start`."""
    days = f"least(datediff(date({end}), date({start})), {longest})"
    return expr(f"if({start} <= {end}, 4 * {days} / {longest} - 2, null)")


def predict_probability(
    train_df: DataFrame,
    df: DataFrame,
    output_col: str,
    numeric_cols: Sequence[str] = (),
) -> DataFrame:
    """Fit a logistic regression on `train_df` and add the probability of a true `label` to `df` as `output_col`.

    The optimizer makes many passes, so numeric features are first rounded to the nearest 0.25 and identical examples
    are merged into one weighted row. If either class is missing, every row gets the Laplace-smoothed positive rate.
    """
    rounded_cols = (
        expr(f"rint(4 * {col_name}) / 4 as {col_name}") for col_name in numeric_cols
    )
    train_df = materialize(
        train_df.groupBy("tokens", *rounded_cols, "label").agg(
            expr("count(*) as weight")
        )
    )
    class_totals = (
        f"coalesce(sum(weight) filter (where {condition}), 0)"
        for condition in ("label", "not label")
    )
    num_rows, num_positive, num_negative = train_df.selectExpr(
        "count(*)", *class_totals
    ).first()
    if not num_positive or not num_negative:
        return df.withColumn(
            output_col, lit((num_positive + 1) / (num_positive + num_negative + 2))
        )
    estimator = LogisticRegression(
        weightCol="weight", regParam=1e-3, standardization=False, maxIter=20, tol=1e-4
    )
    # Merged examples compress so well that Spark's size-based partitioning would put a million of them in one task.
    train_df = train_df.repartition(
        math.ceil(num_rows / EXAMPLES_PER_TASK), "tokens", *numeric_cols
    )
    scored = _fit_and_score(
        estimator,
        train_df.withColumn("label", expr("double(label)")),
        df,
        output_col,
        numeric_cols,
    )
    return scored.withColumn(output_col, 1 / (1 + exp(-col(output_col))))


def predict_value(
    train_df: DataFrame,
    df: DataFrame,
    output_col: str,
    numeric_cols: Sequence[str] = (),
) -> DataFrame:
    """Fit a ridge regression on `train_df` and add the predicted `label` to `df`, or 0 if `train_df` is empty."""
    train_df = materialize(train_df)
    num_rows = train_df.count()
    if not num_rows:
        return df.withColumn(output_col, lit(0.0))
    # The L2 penalty has the weight of one example, so it shrinks rare tokens' coefficients but barely affects common ones.
    estimator = LinearRegression(regParam=1 / num_rows, standardization=False)
    return _fit_and_score(estimator, train_df, df, output_col, numeric_cols)


def _fit_and_score(
    estimator: Estimator,
    train_df: DataFrame,
    df: DataFrame,
    output_col: str,
    numeric_cols: Sequence[str],
) -> DataFrame:
    """Fit the estimator and add its linear score to `df`, using column expressions to avoid per-row vector overhead."""
    # Spark ML cannot fit a model without features, so append a constant token to every row.
    hashed_tokens = expr(
        f"transform(array_append(tokens, ''), token -> string(pmod(xxhash64(token), {NUM_FEATURES})))"
    )
    train_df = train_df.fillna(0, subset=list(numeric_cols)).withColumn(
        "padded", hashed_tokens
    )
    # Index exactly the hash buckets that occur, so a model with few tokens stays small.
    vectorizer = CountVectorizer(
        inputCol="padded", outputCol="known", binary=True, vocabSize=NUM_FEATURES
    ).fit(train_df)
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, "known"], outputCol="features"
    )
    model = estimator.fit(assembler.transform(vectorizer.transform(train_df)))

    coefficients = model.coefficients.toArray().tolist()
    numeric_weights = coefficients[: len(numeric_cols)]
    token_weights = coefficients[len(numeric_cols) :]
    weights = split(lit(",".join(map(repr, token_weights))), ",").cast("array<double>")
    indices = unwrap_udt("known")["indices"]
    token_score = aggregate(
        indices, lit(model.intercept), lambda score, index: score + weights[index]
    )
    numeric_terms = (
        zeroifnull(col_name) * weight
        for col_name, weight in zip(numeric_cols, numeric_weights, strict=True)
    )
    vectorized = vectorizer.transform(df.withColumn("padded", hashed_tokens))
    return vectorized.select(
        *df.columns, sum(numeric_terms, token_score).alias(output_col)
    )
