"""Column-level helpers; every function takes and returns ``Column`` objects."""

from regkit.functions.dates import (
    MAX_SHORT_DAY,
    MIN_SHORT_DAY,
    epoch_days,
    is_real_date,
    real_date,
)
from regkit.functions.text import canonical_names, localized_text, localized_texts
from regkit.functions.versions import bump_version, data_version, version_key

__all__ = [
    "MAX_SHORT_DAY",
    "MIN_SHORT_DAY",
    "bump_version",
    "canonical_names",
    "data_version",
    "epoch_days",
    "is_real_date",
    "localized_text",
    "localized_texts",
    "real_date",
    "version_key",
]
