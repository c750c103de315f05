"""Train/test splitting of labelled rows, and holdout evaluation metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TEST_EVERY = 5


def role(key: str, has_label: Column, unlabelled_role: str = "missing") -> Column:
    """Assign labelled rows to ``test`` if their key is divisible by five, else to ``train``."""
    is_held_out = F.col(key) % TEST_EVERY == 0
    return (
        F.when(~has_label, unlabelled_role).when(is_held_out, "test").otherwise("train")
    )


def mean_on_test_rows(value: Column) -> Column:
    """Average a numeric or boolean column over the test rows; return null if there are none."""
    return F.avg(F.when(F.col("role") == "test", value.cast("double")))


def precision_and_recall(predicted: Column, actual: Column) -> dict[str, Column]:
    """Return aggregate expressions for binary classification metrics on the test rows."""
    return {
        "n_test": F.count_if(F.col("role") == "test"),
        "accuracy": mean_on_test_rows(predicted == actual),
        "precision": mean_on_test_rows(F.when(predicted, actual)),
        "recall": mean_on_test_rows(F.when(actual, predicted)),
    }
