"""Catalog of the source tables used by a run."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import wraps
from typing import Concatenate, ParamSpec

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterfeed.errors import TermError
from rosterfeed.functions.text import empty_as_null
from rosterfeed.operators.joins import join_splittable, union_all
from rosterfeed.operators.placement import (
    SPREAD,
    PartitionStrategy,
    assign_strategies,
    sample_hot_keys,
)
from rosterfeed.sources.parquet import read_parquet
from rosterfeed.sources.schemas import SCHEMAS, validate_schema

Arguments = ParamSpec("Arguments")
Job = Callable[Concatenate["Sources", Arguments], DataFrame]

# Name rows fan out a person's other rows in joins, so far fewer are needed to make a hot key.
ROW_WEIGHTS = {"person_names": 100}


class Sources:
    """Provides source tables by name, with their declared schemas and empty strings read as null.

    Each table is loaded and validated once, on first use, so all steps of a run see the same
    files. Without schema validation, a missing column would silently be read as nulls.
    """

    def __init__(self, spark: SparkSession, load_table: Callable[[str], DataFrame]):
        self.spark = spark
        # Person filter and partition strategy. Until the data is sampled, any key may be hot.
        self.members: Column = F.lit(True)
        self.placement: PartitionStrategy = SPREAD
        self._open_table = load_table
        self._opened: dict[str, DataFrame] = {}
        self._hot: dict[str, set[int]] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Sources:
        """Read `<data_dir>/<table>.parquet`, which may be a file or a partitioned directory."""
        return cls(
            spark, lambda name: read_parquet(spark, name, f"{data_dir}/{name}.parquet")
        )

    @classmethod
    def from_database(cls, spark: SparkSession, database: str) -> Sources:
        """Read the tables or views of a database in the session's catalog."""
        return cls(
            spark,
            lambda name: _select_schema_columns(
                name, spark.table(f"{database}.{name}")
            ),
        )

    def with_tables(self, **tables: DataFrame) -> Sources:
        """Return a copy of these sources with some tables overridden by the given DataFrames."""
        overrides = {
            name: _select_schema_columns(name, df) for name, df in tables.items()
        }
        return Sources(
            self.spark,
            lambda name: overrides[name] if name in overrides else self.raw(name),
        )

    def raw(self, name: str) -> DataFrame:
        """Return a table's declared columns without normalizing their values."""
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]

    def table(self, name: str, predicate: Column | None = None) -> DataFrame:
        """Return a table with empty strings converted to null.

        `predicate` is applied to the raw values so it can be pushed down to the file scan. Use it
        only for conditions that reject both '' and null, such as equality with a code.
        """
        df = self.raw(name)
        return empty_as_null(df if predicate is None else df.filter(predicate))

    def codes(self, kind: str) -> DataFrame:
        """Return the code values of one kind: `ETHN`, `PROGRAM`, `ORGN` or `CURRENT_TERM`."""
        return self.table("code_values", F.col("kind") == kind)

    def resolve_term(self, term: str | None = None) -> str:
        """Return `term` if given, otherwise the current term, of which there must be exactly one."""
        if term:
            return term
        current_terms = self.codes("CURRENT_TERM").select("code").take(2)
        if len(current_terms) != 1 or current_terms[0].code is None:
            found = "several" if len(current_terms) > 1 else "none"
            raise TermError(
                f"code_values must name exactly one CURRENT_TERM, but names {found}"
            )
        return current_terms[0].code

    def for_people(self, people_df: DataFrame) -> Sources:
        """Filter the sources to the people in `people_df`, which must have one row per `pidm`."""
        return _SourcesSubset(
            self, lambda df: join_splittable(df, people_df, ["pidm"], "left_semi")
        )

    def by_placement(self, tables: Sequence[str]) -> list[Sources]:
        """Split the sources into a group of regular keys and, if `tables` has any, one of hot keys."""
        return [
            _PlacementGroup(self, *assignment)
            for assignment in assign_strategies("pidm", self.hot_people(tables))
        ]

    def hot_people(self, tables: Sequence[str]) -> set[int]:
        """Return the hot keys: `pidm` values with very high row counts in any of `tables`.

        Each table is sampled once per run. A job can request all its tables up front to sample
        them together.
        """
        if unsampled_tables := {
            name: self.raw(name) for name in tables if name not in self._hot
        }:
            self._hot |= sample_hot_keys(unsampled_tables, "pidm", ROW_WEIGHTS)
        return set().union(*(self._hot[name] for name in tables))


class _SourcesSubset(Sources):
    """Sources filtered by person. The code table is unfiltered; hot keys come from the parent."""

    def __init__(self, parent: Sources, filter_fn: Callable[[DataFrame], DataFrame]):
        def load_filtered_table(name: str) -> DataFrame:
            return (
                filter_fn(parent.raw(name))
                if "pidm" in SCHEMAS[name].names
                else parent.raw(name)
            )

        super().__init__(parent.spark, load_filtered_table)
        self._whole = parent

    def hot_people(self, tables: Sequence[str]) -> set[int]:
        return self._whole.hot_people(tables)


class _PlacementGroup(_SourcesSubset):
    """Sources filtered to the people who share a partition strategy."""

    def __init__(self, parent: Sources, predicate: Column, strategy: PartitionStrategy):
        super().__init__(parent, lambda df: df.filter(predicate))
        self.members, self.placement = predicate, strategy

    def by_placement(self, tables: Sequence[str]) -> list[Sources]:
        return [self]


def per_person(*tables: str) -> Callable[[Job[Arguments]], Job[Arguments]]:
    """Decorate a job that processes each person independently, using `sources.placement`.

    The job runs once for regular keys and once for any hot keys in `tables`, and the results are
    unioned. `tables` must include the tables of any other `per_person` job that it calls.
    """

    def decorator(job: Job[Arguments]) -> Job[Arguments]:
        @wraps(job)
        def wrapper(
            sources: Sources, *args: Arguments.args, **kwargs: Arguments.kwargs
        ) -> DataFrame:
            return union_all(
                job(group, *args, **kwargs) for group in sources.by_placement(tables)
            )

        return wrapper

    return decorator


def _select_schema_columns(name: str, df: DataFrame) -> DataFrame:
    validate_schema(name, df.schema)
    return df.selectExpr(*SCHEMAS[name].names)
