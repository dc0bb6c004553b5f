"""Spark operators for preparing and publishing time-stamped register data.

The package turns raw deliveries (a metadata document plus headerless CSV lines) into
validated, pseudonymized, year-partitioned datasets with stored metadata documents, and
keeps each datastore's catalog as a change log folded into semantically versioned
releases.  Everything is expressed with the DataFrame API so that Catalyst plans the
joins, aggregations and windows and the work scales with the cluster.

Subpackages:

* ``functions``  Column-level helpers (dates, multilingual texts, versions, hashing).
* ``sources``    Table readers and writers: delivery lines, metadata JSON, datasets,
                 encrypted chunks.
* ``operators``  DataFrame-to-DataFrame operators: validation, pseudonyms, profiles,
                 validity periods, metadata transformation and patching, change logs.
* ``plans``      Jobs that read the catalog tables from a folder and compose operators.
* ``streaming``  Structured Streaming variants of the line checks.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
