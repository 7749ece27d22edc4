"""Readers for the Parquet input tables, and the four-table bundle used by the time series operators."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gaugespark.sources.samples import SampleSource
from gaugespark.sources.schemas import SCHEMAS

NETWORK_TABLES = ("sites", "objects", "points")
TELEMETRY_TABLES = (*NETWORK_TABLES, "samples")


def read_table(
    spark: SparkSession, folder: str, name: str, extra_columns: bool = False
) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, a file or a folder of files, with its declared schema.

    With ``extra_columns``, any undeclared columns in the files are included after the declared ones.
    """
    path = f"{folder}/{name}.parquet"
    schema = SCHEMAS[name]
    if not extra_columns:
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    raw_df = spark.read.parquet(path)
    typed_cols = [col(field.name).cast(field.dataType) for field in schema]
    return raw_df.select(
        *typed_cols,
        *(
            raw_df[f"`{column}`"]
            for column in raw_df.columns
            if column not in schema.names
        ),
    )


def scan(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    where_in: Mapping[str, Collection] | None = None,
    date_column: str = "date",
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Select columns and filter by value lists and an inclusive date range, in a form that allows predicate pushdown."""
    for name, values in (where_in or {}).items():
        df = df.filter(col(name).isin(list(values)))
    if start is not None:
        df = df.filter(
            col(date_column) >= lit(str(start)).cast(df.schema[date_column].dataType)
        )
    if end is not None:
        df = df.filter(
            col(date_column) <= lit(str(end)).cast(df.schema[date_column].dataType)
        )
    return df if columns is None else df.select(*columns)


@dataclass(frozen=True)
class Network:
    """Monitoring network metadata: each site has objects (measured quantities), and each object has recording points."""

    sites: DataFrame
    objects: DataFrame
    points: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Network:
        """Load the three network tables from a folder, including undeclared columns."""
        return cls(
            *(
                read_table(spark, folder, name, extra_columns=True)
                for name in NETWORK_TABLES
            )
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the stored tables keyed by name."""
        return {
            name: getattr(self, name)
            for name in TELEMETRY_TABLES
            if hasattr(self, name)
        }


@dataclass(frozen=True)
class Telemetry(Network):
    """A network together with the samples that its points have recorded.

    ``periods`` may hold each point's ``from_ts`` and ``to_ts``, provided they are kept up to date, for example by
    the streaming point status job. The catalog and date-range reads then avoid a full scan of the samples.
    """

    samples: DataFrame
    periods: DataFrame | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Telemetry:
        """Load the four telemetry tables from a folder, with only their declared columns."""
        return cls(*(read_table(spark, folder, name) for name in TELEMETRY_TABLES))

    @property
    def source(self) -> SampleSource:
        """The source used to query samples, summaries and periods of record."""
        return SampleSource(self.samples, self.periods)

    def with_samples(self, samples: DataFrame) -> Telemetry:
        """Return the same network with different samples and no precomputed periods or summaries."""
        return Telemetry(self.sites, self.objects, self.points, samples)

    def sql(self, statement: str, args: Mapping[str, Any] | None = None) -> DataFrame:
        """Run a Spark SQL query over ``sites``, ``objects``, ``points`` and ``samples``.

        ``args`` binds ``:name`` parameters. Session views with the same names are neither used nor replaced.
        """
        spark = self.samples.sparkSession
        views = {name: f"{name}_{uuid.uuid4().hex}" for name in TELEMETRY_TABLES}
        for name, df in self.tables().items():
            df.createTempView(views[name])
        ctes = ", ".join(
            f"{name} AS (SELECT * FROM {view})" for name, view in views.items()
        )
        try:
            return spark.sql(
                f"WITH {ctes} (\n{statement.strip().rstrip(';')}\n)", dict(args or {})
            )
        finally:
            for view in views.values():
                spark.catalog.dropTempView(view)


class SourceBackedTelemetry(Telemetry):
    """Telemetry backed by a sample source that can answer some queries without a full scan of the samples."""

    def __init__(self, network: Network, source: SampleSource) -> None:
        Network.__init__(self, network.sites, network.objects, network.points)
        self._source = source

    @property
    def source(self) -> SampleSource:
        return self._source

    @property
    def samples(self) -> DataFrame:
        return self._source.samples

    @property
    def periods(self) -> DataFrame | None:
        return self._source.periods
