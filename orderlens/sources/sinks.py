"""Output tables of the jobs, as plain Parquet folders.

Every job run writes its tables into new folders ``<root>/<table>/run=<run_id>``. When all are complete, it
appends their names to the small Parquet table ``<root>/published_runs``. Later jobs look up the newest run
there. So a re-run replaces what readers see, a failed run publishes nothing, and no earlier folder is
touched; removing old runs is left to the retention policy of the storage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PUBLISHED = "published_runs"
PUBLISHED_SCHEMA = "run_id string, table string, has_rows boolean"


def read_if_present(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``; None if nothing was written there yet."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def run_path(root: str, table: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{table}/run={run_id}"


def write_run_table(df: DataFrame, root: str, table: str, run_id: str,
                    partition_by: list[str] | None = None) -> str:
    """Write one table of a run (readers see it from :func:`publish_run` on)."""
    path = run_path(root, table, run_id)
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def published_runs(spark: SparkSession, root: str) -> DataFrame:
    found = read_if_present(spark, f"{root.rstrip('/')}/{PUBLISHED}", PUBLISHED_SCHEMA)
    # As a query without rows, it needs no job.
    return spark.sql("SELECT '' AS run_id, '' AS `table`, true AS has_rows WHERE false") if found is None else found


def publish_run(spark: SparkSession, root: str, run_id: str, tables: list[str], empty: list[str] | None = None) -> None:
    """Publish the run's tables at once, in one file. Tables named in ``empty`` are replaced by none."""
    if not published_runs(spark, root).where(F.col("run_id") == run_id).isEmpty():
        raise FileExistsError(f"run {run_id} is published already")
    rows = [(run_id, t, True) for t in tables] + [(run_id, t, False) for t in empty or []]
    spark.createDataFrame(rows, PUBLISHED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/{PUBLISHED}")


def run_tables(spark: SparkSession, root: str, run_id: str) -> list[str]:
    """Names of the tables that a run published."""
    rows = published_runs(spark, root).where((F.col("run_id") == run_id) & F.col("has_rows"))
    return sorted(r.table for r in rows.select("table").collect())


def latest_run(spark: SparkSession, root: str, table: str) -> str | None:
    """Run id of the newest published run of ``table``; None if that run left the table out as empty."""
    runs = published_runs(spark, root).where(F.col("table") == table)
    return runs.agg(F.max_by(F.when(F.col("has_rows"), F.col("run_id")), "run_id")).first()[0]


def read_latest(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """The current version of ``table`` below ``root``, or None when it was never published."""
    run_id = latest_run(spark, root, table)
    if run_id is None:
        return None
    return spark.read.parquet(run_path(root, table, run_id))
