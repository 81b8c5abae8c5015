"""Holdout splits, feature encoding, model fitting and hyperparameter tuning."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.tuning import CrossValidator, TrainValidationSplit
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from flintmill.functions.columns import ColumnOrName
from flintmill.functions.randomness import uniform, uniform_int
from flintmill.functions.text import sql_name
from flintmill.workspace import materialize, materialize_counted

SEED = 42


def held_out(keys: Sequence[ColumnOrName], fraction: float, seed: int = SEED) -> Column:
    """Return a boolean column that selects a reproducible random `fraction` of the rows."""
    return uniform(seed, "held out", *keys) < fraction


def checkpoint_examples(
    df: DataFrame, fitted_on: Column | None = None
) -> tuple[DataFrame, int]:
    """Checkpoint `df` for repeated reads during fitting, and count the training examples."""
    checkpointed_df, n_examples = materialize_counted(df, fitted_on)
    if n_examples == 0:
        raise ValueError("there are no rows to fit a model on")
    return checkpointed_df, n_examples


def save_and_reload(model: Model, path: str) -> Model:
    """Save a model to `path`, overwriting any existing one, and return the reloaded copy."""
    model.write().overwrite().save(path)
    return type(model).load(path)


def _category_stages(
    columns: Sequence[str], one_hot: bool
) -> tuple[list, dict[str, str]]:
    """Return the categorical encoding stages and a mapping from input to encoded column names."""
    prefixed = [f"{name}_tagged" for name in columns]
    indexed = [f"{name}_index" for name in columns]
    encoded = [f"{name}_flags" for name in columns]
    # The prefix stops an empty category from producing an empty, and thus invalid, feature name.
    prefix_exprs = (
        f"concat('=', {sql_name(old)}) AS {sql_name(new)}"
        for old, new in zip(columns, prefixed)
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {', '.join(prefix_exprs)} FROM __THIS__"),
        StringIndexer(inputCols=prefixed, outputCols=indexed, handleInvalid="keep"),
    ]
    if one_hot:
        stages.append(OneHotEncoder(inputCols=indexed, outputCols=encoded))
    return stages, dict(zip(columns, encoded if one_hot else indexed))


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes columns into a `features` vector: strings as categorical, the rest as numeric."""

    model: PipelineModel
    slot_names: list[str]
    most_categories: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        one_hot: bool = True,
        max_codes: int = 0,
    ) -> Self:
        """Fit the encoder. Tree models use category indices; other models need `one_hot`.

        Unseen categories map to an extra index, or to all zeros when one-hot encoded. Numeric
        columns with at most `max_codes` distinct values are also treated as categorical.
        """
        categorical = [
            name for name in columns if isinstance(df.schema[name].dataType, StringType)
        ]
        if max_codes and (
            numeric := [name for name in columns if name not in categorical]
        ):
            n_distinct = df.agg(*map(F.count_distinct, numeric)).first()
            categorical += [
                name for name, n in zip(numeric, n_distinct) if n <= max_codes
            ]
        stages, encoded_cols = (
            _category_stages(categorical, one_hot) if categorical else ([], {})
        )
        input_cols = [encoded_cols.get(name, name) for name in columns]
        assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
        model = Pipeline(stages=[*stages, assembler]).fit(df)

        indexers = [
            stage for stage in model.stages if isinstance(stage, StringIndexerModel)
        ]
        labels = dict(zip(categorical, indexers[0].labelsArray)) if indexers else {}
        suffixes = (labels.get(name, [""]) if one_hot else [""] for name in columns)
        slot_names = [
            name + suffix for name, group in zip(columns, suffixes) for suffix in group
        ]
        return cls(model, slot_names, max(map(len, labels.values()), default=0) + 1)

    def then_fit(self, estimator: Estimator, df: DataFrame) -> PipelineModel:
        """Fit `estimator` on the encoded data and return a pipeline of the encoder and model."""
        return PipelineModel(
            [*self.model.stages, estimator.fit(self.model.transform(df))]
        )

    def by_slot(self, weights: Sequence[float]) -> dict[str, float]:
        """Map feature names to a model's coefficients or importances."""
        return dict(zip(self.slot_names, map(float, weights), strict=True))


def tune(
    df: DataFrame,
    key: str,
    estimator: Estimator,
    param_name: str,
    values: Sequence[object],
    evaluator: Evaluator,
    n_folds: int | None,
) -> tuple[list[float], Model]:
    """Return each parameter value's validation metric and the best model refitted on all rows.

    Folds are derived from `key`, so they are the same across values and runs. Duplicate examples
    in a fold are aggregated into one weighted row, since the search reads them hundreds of times.
    If `n_folds` is None, a single 75/25 train/validation split is used.
    """
    estimator = estimator.copy().setWeightCol("count")
    evaluator = evaluator.copy().setWeightCol("count")
    search_kwargs = {
        "estimator": estimator,
        "estimatorParamMaps": [
            {estimator.getParam(param_name): value} for value in values
        ],
        "evaluator": evaluator,
        "parallelism": len(values),
        "seed": SEED,
    }
    if n_folds is None:
        unit_weight_df = df.withColumn("count", F.lit(1))
        split_model = TrainValidationSplit(trainRatio=0.75, **search_kwargs).fit(
            unit_weight_df
        )
        return list(map(float, split_model.validationMetrics)), split_model.bestModel
    fold = uniform_int(n_folds, SEED, "fold", key).alias("fold")
    example_cols = [estimator.getFeaturesCol(), estimator.getLabelCol()]
    weighted_df = materialize(df.groupBy(fold, *example_cols).count())
    cv_model = CrossValidator(numFolds=n_folds, foldCol="fold", **search_kwargs).fit(
        weighted_df
    )
    return list(map(float, cv_model.avgMetrics)), cv_model.bestModel
