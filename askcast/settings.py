"""Settings and defaults for the daily run."""

from dataclasses import dataclass

SEED = 42

# Number of hash buckets, minimum document frequency in the training set for a bucket to get a
# weight, and regularisation strength.
NUM_BUCKETS = 1000
MIN_DOC_FREQ = 5
REG_STRENGTH = 0.3


@dataclass(frozen=True)
class LogisticSettings:
    """Hyperparameters for the logistic regression classifier."""

    buckets: int = NUM_BUCKETS
    min_doc_freq: int = MIN_DOC_FREQ
    strength: float = REG_STRENGTH

    def __post_init__(self) -> None:
        if not (self.buckets >= 1 and self.min_doc_freq >= 1 and self.strength >= 0):
            raise ValueError("buckets and min_doc_freq start at 1, and strength at 0")


@dataclass(frozen=True)
class SearchSettings:
    """Search filters and pagination limits for fetching questions.

    ``created_until`` is an inclusive bound in epoch seconds; the default is 2020-04-01 00:00 UTC.
    """

    tag: str = "machine-learning"
    created_until: int = 1585699200
    max_pages: int = 3
    page_size: int = 100

    def __post_init__(self) -> None:
        if self.max_pages < 1 or self.page_size < 1:
            raise ValueError("max_pages and page_size must be at least 1")


@dataclass(frozen=True)
class SplitSettings:
    """Test and validation holdout ratios, and the random seed used to assign rows to splits."""

    test_ratio: float = 0.1
    val_ratio: float = 0.1
    seed: int = SEED

    def __post_init__(self) -> None:
        test, val = self.test_ratio, self.val_ratio
        if not (test >= 0 and val >= 0 and test + val <= 1):
            raise ValueError(
                f"ratios must not be negative or add up to more than 1: test={test}, val={val}"
            )

    def last_ranks(self, n_rows: int) -> tuple[int, int]:
        """Return the last rank of the test split and of the validation split that follows it.

        Split sizes are computed from ``n_rows`` and rounded half to even.
        """
        n_test = round(self.test_ratio * n_rows)
        return n_test, min(n_test + round(self.val_ratio * n_rows), n_rows)
