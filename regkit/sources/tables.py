"""Catalog tables stored as one Parquet file or folder each under a common folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "jobs",
    "deliveries",
    "delivery_lines",
    "unit_types",
    "pseudonyms",
    "released_metadata",
    "release_log",
    "draft_changes",
    "published_data",
    "data_files",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one catalog table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


class Catalog:
    """Lazy access to the tables of one folder, each read at most once per plan."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    @property
    def lines(self) -> DataFrame:
        """Delivery lines with one row per ``(job_id, line_no)``.

        Every job built on one catalog uses this same DataFrame, so the deduplicating
        shuffle appears once in a plan and later branches reuse its output.
        """
        if "_lines" not in self._cache:
            from regkit.sources.delivery_lines import distinct_lines

            self._cache["_lines"] = distinct_lines(self.delivery_lines.select("job_id", "line_no", "line"))
        return self._cache["_lines"]

    def use_lines(self, lines: DataFrame) -> None:
        """Take distinct ``job_id, line_no, line`` from elsewhere than the line table."""
        self._cache["_lines"] = lines

    def use_pseudonyms(self, pseudonyms: DataFrame) -> None:
        """Take the known ``id_type, identifier, pseudonym`` from elsewhere than the table."""
        self._cache["pseudonyms"] = pseudonyms

    def use_tables(self, **tables: DataFrame) -> None:
        """Take whole tables from elsewhere than the folder."""
        self._cache.update(tables)

    def memo(self, name: str, build) -> DataFrame:
        """A derived table written once per catalog under the shared folder and reused.

        Jobs that need the same derived table several times (transformed documents,
        patch pairs) then read it instead of recomputing its plan in every branch.
        """
        key = f"_memo_{name}"
        if key not in self._cache:
            from regkit.session import materialize, new_run_dir

            self._cache[key] = materialize(build(), f"{new_run_dir(self.spark, name)}/table")
        return self._cache[key]

    def stage_lines(self, path: str) -> DataFrame:
        """Write the distinct lines once to ``path`` and use that table from now on.

        Jobs that pass over the lines several times (checks, typing, identifiers) then
        read a table that is already deduplicated and split into many files, instead of
        scanning and shuffling the raw lines again for every step.
        """
        from regkit.session import materialize

        self._cache["_lines"] = materialize(self.lines, path)
        return self._cache["_lines"]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]
