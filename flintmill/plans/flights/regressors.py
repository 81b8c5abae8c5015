"""Regression models for flight arrival delay and air time."""

from collections.abc import Sequence

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    GeneralizedLinearRegression,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintmill.functions.columns import all_not_null
from flintmill.ml.metrics import regression_metrics
from flintmill.ml.training import (
    SEED,
    FeatureEncoder,
    held_out,
    save_and_reload,
    checkpoint_examples,
    tune,
)
from flintmill.plans import job
from flintmill.plans.flights.inputs import (
    DELAY_FEATURES,
    distinct_flights,
    predictable_flights,
)
from flintmill.session import map_concurrently
from flintmill.sources.files import write_files
from flintmill.sources.literals import from_records
from flintmill.sources.reports import write_report
from flintmill.sources.tables import read_table
from flintmill.workspace import resolve_output_dir

# Delays have a long tail, which Spark's default maxBins of 32 would bin too coarsely.
_SPLIT_CANDIDATES = 256


def _with_known_outcome(flights: DataFrame) -> DataFrame:
    return predictable_flights(flights).filter(F.isnotnull("arr_delay"))


def _prepare_for_trees(flights: DataFrame) -> tuple[DataFrame, FeatureEncoder, dict]:
    """Return flights with `is_test`, an encoder fit on the training set, and shared tree params."""
    split = _with_known_outcome(flights).withColumn(
        "is_test", held_out(["flight_id"], 0.2)
    )
    examples, _ = checkpoint_examples(split, ~F.col("is_test"))
    encoder = FeatureEncoder.fit(
        examples.filter("NOT is_test"), DELAY_FEATURES, one_hot=False
    )
    n_bins = max(_SPLIT_CANDIDATES, encoder.most_categories)
    return examples, encoder, {"labelCol": "arr_delay", "maxBins": n_bins, "seed": SEED}


@job
def delay_linear_regression(
    spark: SparkSession,
    data_dir: str,
    *,
    strength: float = 0.3,
    l1_share: float = 0.8,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit OLS and elastic net models of arrival delay; return predictions and OLS residuals."""
    examples, _ = checkpoint_examples(
        _with_known_outcome(read_table(spark, data_dir, "flights"))
    )
    encoder = FeatureEncoder.fit(examples, ["dep_delay", "taxi_out", "distance"])
    examples = encoder.model.transform(examples)
    estimators = {
        "least_squares": LinearRegression(labelCol="arr_delay"),
        "elastic_net": LinearRegression(
            labelCol="arr_delay",
            predictionCol="elastic_prediction",
            regParam=strength,
            elasticNetParam=l1_share,
        ),
    }
    ols, elastic_net = map_concurrently(
        spark, lambda est: est.fit(examples), estimators.values()
    )
    summaries = {
        name: {
            "coefficients": encoder.by_slot(model.coefficients.toArray()),
            "intercept": model.intercept,
            "rmse": model.summary.rootMeanSquaredError,
            "r2": model.summary.r2,
        }
        for name, model in zip(estimators, (ols, elastic_net))
    }
    write_report(
        spark, resolve_output_dir(spark, "linear-model", output_dir), **summaries
    )
    residual = (F.col("arr_delay") - F.col("prediction")).alias("residual")
    scored = elastic_net.transform(ols.transform(examples))
    return scored.select(
        "flight_id", "arr_delay", "prediction", residual, "elastic_prediction"
    )


@job
def air_time_glm_tuning(
    spark: SparkSession,
    data_dir: str,
    *,
    family: str = "gaussian",
    link: str = "identity",
    strengths: Sequence[float] = (0.0, 0.5, 1.0),
    n_folds: int = 2,
) -> DataFrame:
    """Cross-validate and refit a GLM of air time on distance per L2 regularization strength."""
    columns = ["air_time", "distance"]
    flights = distinct_flights(spark, data_dir, *columns, where=all_not_null(*columns))
    examples, n_flights = checkpoint_examples(flights)
    examples = FeatureEncoder.fit(examples, ["distance"]).model.transform(examples)
    estimator = GeneralizedLinearRegression(
        labelCol="air_time", family=family, link=link
    )
    evaluator = RegressionEvaluator(labelCol="air_time", metricName="rmse")

    strengths = sorted(strengths)
    cv_rmses, _ = tune(
        examples, "flight_id", estimator, "regParam", strengths, evaluator, n_folds
    )
    models = map_concurrently(
        spark,
        lambda strength: estimator.fit(examples, {estimator.regParam: strength}),
        strengths,
    )
    best = strengths[cv_rmses.index(min(cv_rmses))]
    return from_records(
        spark,
        [
            (
                strength,
                n_flights,
                rmse,
                strength == best,
                model.coefficients[0],
                model.intercept,
            )
            for strength, rmse, model in zip(strengths, cv_rmses, models)
        ],
        "reg_param decimal(5,4), n_flights bigint, cv_rmse double, is_best boolean, "
        "slope double, intercept double",
    )


def train_delay_forest(
    flights: DataFrame, n_trees: int, max_depth: int, base_dir: str
) -> DataFrame:
    """Train, save and reload a random forest; score flights and export metrics and importances."""
    spark = flights.sparkSession
    examples, encoder, params = _prepare_for_trees(flights)
    estimator = RandomForestRegressor(numTrees=n_trees, maxDepth=max_depth, **params)
    model = save_and_reload(
        encoder.then_fit(estimator, examples.filter("NOT is_test")), f"{base_dir}/model"
    )
    scored = model.transform(examples).select(
        "flight_id", "arr_delay", "is_test", "prediction"
    )

    metrics = regression_metrics(
        scored.filter("is_test"), "arr_delay", "prediction"
    ).first()
    hyperparams = {"n_trees": n_trees, "max_depth": max_depth, "seed": SEED}
    write_report(
        spark, base_dir, **hyperparams, test_rmse=metrics["rmse"], test_r2=metrics["r2"]
    )
    importances = encoder.by_slot(model.stages[-1].featureImportances.toArray())
    ranked = sorted(importances.items(), key=lambda item: item[1], reverse=True)
    importances_df = from_records(spark, ranked, "feature string, importance double")
    write_files(importances_df, f"{base_dir}/importances", "csv")
    return scored


@job
def delay_forest_job(
    spark: SparkSession,
    data_dir: str,
    *,
    n_trees: int = 20,
    max_depth: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save a random forest, then predict arrival delays with the reloaded model."""
    base_dir = resolve_output_dir(spark, "delay-forest", output_dir)
    return train_delay_forest(
        read_table(spark, data_dir, "flights"), n_trees, max_depth, base_dir
    )


@job
def delay_tree_regressors(
    spark: SparkSession, data_dir: str, *, max_depth: int = 5, n_boosted_trees: int = 20
) -> DataFrame:
    """Predict arrival delays with a decision tree and with gradient-boosted trees."""
    examples, encoder, params = _prepare_for_trees(
        read_table(spark, data_dir, "flights")
    )
    examples = encoder.model.transform(examples)
    params = {**params, "maxDepth": max_depth}
    estimators = [
        DecisionTreeRegressor(predictionCol="tree_prediction", **params),
        GBTRegressor(
            predictionCol="boosted_prediction", maxIter=n_boosted_trees, **params
        ),
    ]
    train_df = examples.filter("NOT is_test")
    tree_model, gbt_model = map_concurrently(
        spark, lambda est: est.fit(train_df), estimators
    )
    return gbt_model.transform(tree_model.transform(examples)).select(
        "flight_id", "arr_delay", "is_test", "tree_prediction", "boosted_prediction"
    )
