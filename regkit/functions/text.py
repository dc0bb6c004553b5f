"""Multilingual texts and canonical names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delivered data-type names and the names the stored documents use for them.
STORED_TYPE_NAMES = {"STRING": "String", "LONG": "Long", "DOUBLE": "Double", "DATE": "Instant"}


def localized_text(texts: Column, language: str = "no") -> Column:
    """Value of the first ``{languageCode, value}`` entry in ``language``; null if none."""
    return F.get(F.filter(texts, lambda t: t["languageCode"] == F.lit(language)), 0)["value"]


def localized_texts(list_of_texts: Column, language: str = "no") -> Column:
    """Apply :func:`localized_text` to every element of an array of texts."""
    return F.transform(list_of_texts, lambda t: localized_text(t, language))


def has_text_in(texts: Column, language: str = "no") -> Column:
    """True when a present text has an entry in ``language``; null when the text is absent."""
    return F.exists(texts, lambda t: F.coalesce(t["languageCode"] == F.lit(language), F.lit(False)))


def canonical_names(name: Column, mapping: dict[str, str] | None = None) -> Column:
    """Map names through ``mapping`` (exact case); unknown names pass through unchanged."""
    mapping = mapping or STORED_TYPE_NAMES
    lookup = F.create_map(*[F.lit(x) for pair in mapping.items() for x in pair])
    return F.coalesce(F.try_element_at(lookup, name), name)
