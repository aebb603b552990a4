import pytest

from tests.support import make_df, collect_sorted_rows
from wardflow.operators.learning import predict_probability, predict_value

SCHEMA = "id int, tokens array<string>, size double"


@pytest.mark.parametrize(
    ("labels", "share"), [([], 0.5), ([True, True], 0.75), ([False, False], 0.25)]
)
def test_predicts_smoothed_base_rate_when_a_class_is_missing(spark, labels, share):
    train_df = make_df(
        spark, f"{SCHEMA}, label boolean", [(0, ["a"], 1.0, label) for label in labels]
    )
    predictions_df = predict_probability(
        train_df, make_df(spark, SCHEMA, [(1, ["a"], 1.0)]), "p", ["size"]
    )
    assert collect_sorted_rows(predictions_df, "p") == [(share,)]


def test_predicts_base_rate_when_training_data_has_no_tokens(spark):
    train_df = make_df(
        spark,
        f"{SCHEMA}, label boolean",
        [(0, [], None, i % 4 == 0) for i in range(400)],
    )
    ((probability,),) = collect_sorted_rows(
        predict_probability(train_df, make_df(spark, SCHEMA, [(1, ["a"], None)]), "p"),
        "p",
    )
    assert probability == pytest.approx(0.25, abs=0.01)


def test_regression_fits_linear_relationship_and_predicts_mean_for_unknown_features(
    spark,
):
    effects = {"a": 1.0, "b": 3.0}
    train_rows = [
        (0, [token], size / 10, effects[token] + size / 5)
        for token in effects
        for size in range(-20, 21)
    ] * 10
    test_df = make_df(
        spark, SCHEMA, [(1, ["a"], 1.0), (2, ["b"], None), (3, ["unseen"], None)]
    )
    predictions_df = predict_value(
        make_df(spark, f"{SCHEMA}, label double", train_rows),
        test_df,
        "value",
        ["size"],
    )
    assert [
        value for _, value in collect_sorted_rows(predictions_df, "id", "value")
    ] == pytest.approx([3, 3, 2], abs=0.02)


def test_frequent_token_remains_predictive_among_many_rare_tokens(spark):
    rare_tokens_expr = (
        "transform(sequence(1, 100), i -> concat(id div 2, '.', i)) as tokens"
    )
    noise_df = spark.range(1400).selectExpr(rare_tokens_expr, "id % 2 = 0 as label")
    signal_df = spark.range(20_000).selectExpr(
        "array(if(id % 2 = 0, 'yes', 'no')) as tokens", "id % 2 = 0 as label"
    )
    test_df = make_df(spark, SCHEMA, [(1, ["yes"], None), (2, ["no"], None)])
    (_, p_yes), (_, p_no) = collect_sorted_rows(
        predict_probability(noise_df.union(signal_df), test_df, "p"), "id", "p"
    )
    assert p_no < 0.05 < 0.95 < p_yes
