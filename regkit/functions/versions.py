"""Semantic versions written ``MAJOR.MINOR.PATCH.0`` (or ``M_m_p`` / ``M_m``).

Versions order part by part as integers; as strings ``9.0.0.0`` would sort after
``10.0.0.0``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPDATE_TYPES = ("MAJOR", "MINOR", "PATCH")


def _part(version: Column, index: int) -> Column:
    return F.coalesce(F.get(F.split(version, r"[._]"), index).try_cast("int"), F.lit(0))


def version_key(version: Column) -> Column:
    """Orderable ``struct<major, minor, patch>`` of a version string."""
    return F.struct(
        _part(version, 0).alias("major"), _part(version, 1).alias("minor"), _part(version, 2).alias("patch")
    )


def format_version(key: Column) -> Column:
    """``M.m.p.0`` from a :func:`version_key` struct."""
    return F.concat_ws(".", key["major"], key["minor"], key["patch"], F.lit(0))


def bump_key(key: Column, update_type: Column) -> Column:
    """Increment one part of a version key and zero the lower parts.

    An update type other than MAJOR, MINOR or PATCH raises an error.
    """
    major, minor, patch = key["major"], key["minor"], key["patch"]
    zero = F.lit(0)
    return (
        F.when(update_type == "MAJOR", F.struct((major + 1).alias("major"), zero.alias("minor"), zero.alias("patch")))
        .when(update_type == "MINOR", F.struct(major.alias("major"), (minor + 1).alias("minor"), zero.alias("patch")))
        .when(update_type == "PATCH", F.struct(major.alias("major"), minor.alias("minor"), (patch + 1).alias("patch")))
        .otherwise(F.raise_error(F.concat(F.lit("unknown update type: "), F.coalesce(update_type, F.lit("null")))))
    )


def bump_version(version: Column, update_type: Column) -> Column:
    """Next version string ``M.m.p.0`` after ``version`` for ``update_type``."""
    return format_version(bump_key(version_key(version), update_type))


def data_version(version: Column) -> Column:
    """Data-file suffix ``M_m`` of a version string."""
    key = version_key(version)
    return F.concat_ws("_", key["major"], key["minor"])


FIRST_VERSION = "1.0.0.0"
