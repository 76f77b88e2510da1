"""Write the predictions and evaluation metrics of classifier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from textsignal.core.outputs import publish
from textsignal.core.storage import resolve_output_folder
from textsignal.functions.splits import is_test
from textsignal.operators.metrics import compute_confusion_metrics


def write_predictions_and_metrics(
    predictions: DataFrame, output_dir: str | None, model_name: str
) -> DataFrame:
    """Write ``<model_name>_predictions`` and ``<model_name>_metrics``, and return the predictions.

    The metrics are the confusion matrix counts and ROC AUC on the test split. If there is no
    ``split`` column, all rows are evaluated.
    """
    output_dir = resolve_output_folder(predictions.sparkSession, output_dir)
    published = publish(predictions, output_dir, f"{model_name}_predictions")
    test_predictions = (
        published.filter(is_test()) if "split" in published.columns else published
    )
    publish(
        compute_confusion_metrics(test_predictions), output_dir, f"{model_name}_metrics"
    )
    return published
