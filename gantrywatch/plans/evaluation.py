"""Store a model's predictions together with its evaluation metrics on held-out data."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from gantrywatch.scratch import written

logger = logging.getLogger(__name__)


def store_and_score(
    predictions: DataFrame, score_fn: Callable[[DataFrame], DataFrame], output_dir: str
) -> DataFrame:
    """Write ``predictions`` and their small ``scores`` table to a new directory, and log the scores.

    Returns the predictions read back from storage, so they are exactly the rows that were scored.
    """
    stored_predictions = written(predictions, f"{output_dir}/predictions")
    for metrics in written(
        score_fn(stored_predictions), f"{output_dir}/scores"
    ).collect():
        logger.info("Held-out scores of %s: %s", output_dir, metrics.asDict())
    return stored_predictions
