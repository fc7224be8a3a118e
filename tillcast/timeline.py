"""Time-based training, validation and forecast splits."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.columns import BLOCK, TRAIN, VALIDATION

# Defaults: the month to forecast (November 2015) and the calendar lags, in months.
FORECAST_BLOCK = 34
LAGS = (1, 2, 3, 6)


@dataclass(frozen=True)
class Timeline:
    """Time-based splits, defined relative to the forecast month.

    Validation uses the last ``validation_months`` months of history, so a model is always evaluated
    on months after its training data. Months before ``first_train_block`` are used only for feature
    warm-up; ``None`` trains on the full history.
    """

    forecast_block: int = FORECAST_BLOCK
    first_train_block: int | None = 13
    validation_months: int = 1

    @property
    def last_block(self) -> int:
        """The latest month of history."""
        return self.forecast_block - 1

    @property
    def first_validation_block(self) -> int:
        return self.forecast_block - self.validation_months

    def past_warm_up(self) -> Column:
        """Return a predicate for rows in or after the first training month."""
        if self.first_train_block is None:
            return F.lit(True)
        return F.col(BLOCK) >= self.first_train_block

    def in_a_split(self) -> Column:
        """Return a predicate for rows in the training or validation months."""
        return self.past_warm_up() & (F.col(BLOCK) <= self.last_block)

    def split(self) -> Column:
        """Return each row's split name, or null outside the training and validation months."""
        split_name = F.when(
            F.col(BLOCK) < self.first_validation_block, TRAIN
        ).otherwise(VALIDATION)
        return F.when(self.in_a_split(), split_name)
