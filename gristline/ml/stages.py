"""MLlib pipeline adapters for the library's encoder and resamplers, and for user-defined stages and metrics."""

from collections.abc import Callable

from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.evaluation import Evaluator
from pyspark.sql import DataFrame

from gristline.ml.encoding import InputSpec, fit_encoding

Step = Callable[[DataFrame], DataFrame]


class TabularEncoder(Estimator):
    """Imputes, scales and dummy-encodes `inputs` into a vector. The fitted model can be saved with the pipeline."""

    def __init__(self, inputs: InputSpec, output: str = "features"):
        super().__init__()
        self.inputs, self.output = inputs, output

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        return fit_encoding(dataset, self.inputs).as_stage(self.output)


class FunctionStep(Transformer):
    """Wraps a DataFrame-to-DataFrame function. Use a `SQLTransformer` if the stage must be saved with a model."""

    def __init__(self, function: Step):
        super().__init__()
        self.function = function

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.function(dataset)


class EstimatorStep(Estimator):
    """Wraps a `fit` function that takes the training data and returns the function or transformer to apply."""

    def __init__(self, fit: Callable[[DataFrame], Step | Transformer]):
        super().__init__()
        self.fit_function = fit

    def _fit(self, dataset: DataFrame) -> Transformer:
        fitted = self.fit_function(dataset)
        return fitted if isinstance(fitted, Transformer) else FunctionStep(fitted)


class Resampled(Estimator):
    """Trains an estimator on resampled data. No resampling is applied at prediction time."""

    def __init__(self, resample: Step, estimator: Estimator):
        super().__init__()
        self.resample = resample
        self.estimator = estimator

    def copy(self, extra: dict | None = None) -> "Resampled":
        """Return a copy with the `extra` params applied to the wrapped estimator, so that it can be tuned."""
        return Resampled(self.resample, self.estimator.copy(extra))

    def _fit(self, dataset: DataFrame) -> Model:
        return self.estimator.fit(self.resample(dataset))


class FunctionEvaluator(Evaluator):
    """Wraps a function that computes a metric from predictions, for use in hyperparameter tuning."""

    def __init__(
        self, function: Callable[[DataFrame], float], larger_is_better: bool = True
    ):
        super().__init__()
        self.function = function
        self.larger_is_better = larger_is_better

    def isLargerBetter(self) -> bool:
        return self.larger_is_better

    def _evaluate(self, dataset: DataFrame) -> float:
        return self.function(dataset)
