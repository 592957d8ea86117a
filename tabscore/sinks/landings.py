"""Publishing scores landing by landing, so that doing it again changes nothing.

Each sink keeps a landing's rows in a partition of their own and replaces that partition
as a whole. A job that stopped between two sinks can therefore simply publish its landings
again: no row is lost, and none is there twice.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tabscore.sinks.files import PublishError, PublishReport, Sinks, csv_writer, write_sinks

LANDING = "landing_id"


def replace_landings(df: DataFrame, table: str, location: str | None = None) -> None:
    """Put the rows of ``df`` into a SQL table partitioned by landing, in place of what it
    holds of the same landings. The table is created when absent."""
    spark = df.sparkSession
    columns = [c for c in df.columns if c != LANDING]
    if not spark.catalog.tableExists(table):
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*columns, LANDING).schema.fields)
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet PARTITIONED BY ({LANDING}){where}")
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        df.select(*columns, LANDING).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(mode, before)


def publish_landings(df: DataFrame, sinks: Sinks) -> None:
    """Write the scores of whole landings to the CSV export, the archive and the SQL table,
    each by landing. Every sink is tried; then :class:`PublishError` is raised if any failed.
    An empty ``df`` changes nothing. Each landing is one file in every sink, however many
    landings are published at once; creating the files is most of the work, so all cores share it."""
    df = df.repartition(2 * df.sparkSession.sparkContext.defaultParallelism, LANDING)

    def write_csv(path: str) -> None:
        csv_writer(df, "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(LANDING).csv(path)

    steps = {"export": (sinks.export_path, write_csv),
             "archive": (sinks.archive_location and f"{sinks.archive_location.rstrip('/')}/predictions", write_csv),
             "table": (sinks.table, lambda table: replace_landings(df, table, sinks.table_location))}
    errors = write_sinks(df.sparkSession, {name: partial(step, target) for name, (target, step) in steps.items() if target})
    if errors:
        raise PublishError(PublishReport(errors=errors))
