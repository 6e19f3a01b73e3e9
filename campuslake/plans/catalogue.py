"""The college's extract as named tables and a view in one database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campuslake.plans.report import learner_enrolment_report
from campuslake.sources.schemas import SCHEMAS
from campuslake.sources.sinks import new_run_id, publish, table_location
from campuslake.sources.tables import Tables

STATE_VIEW = "enrolment_current_state"


def load_table(df: DataFrame, database: str, name: str) -> None:
    """Write ``df`` to a new folder and let the table ``database``.``name`` point there once it is complete."""
    spark = df.sparkSession
    folder = table_location(spark, f"{database}_tables/{name}/{new_run_id()}")
    df.write.parquet(folder)
    if spark.catalog.tableExists(f"{database}.{name}"):
        spark.sql(f"ALTER TABLE `{database}`.`{name}` SET LOCATION '{folder}'")
        spark.catalog.refreshTable(f"{database}.{name}")
    else:
        spark.catalog.createTable(f"{database}.{name}", folder, "parquet", df.schema)


def load_extract(spark: SparkSession, root: str, database: str) -> None:
    """Load every input of ``root``, or none if the columns or types of any differ from the declared ones."""
    tables = Tables(spark, root, strict=True)
    frames = {name: tables[name] for name in SCHEMAS}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{table_location(spark, f'{database}.db')}'")
    for name, df in frames.items():
        load_table(df, database, name)
    columns = ", ".join(SCHEMAS["enrolments"].names)
    spark.sql(
        f"CREATE OR REPLACE VIEW `{database}`.{STATE_VIEW} AS SELECT {columns} FROM "
        f"(SELECT *, row_number() OVER (PARTITION BY e_id ORDER BY e_modified DESC NULLS LAST) AS version FROM `{database}`.enrolments) "
        "WHERE version = 1"
    )


def college_catalogue(spark: SparkSession, root: str, database: str = "college") -> DataFrame:
    """Load the extract into ``database``, publish the enrolment form read from there, and list what the database holds.

    Any job takes the name of the database in place of an extract folder.
    Extracts with other columns or types than declared raise
    ``SchemaMismatch`` and leave the tables as they were.  One row for each
    table and view, with the rows read by its name.
    """
    load_extract(spark, root, database)
    publish(learner_enrolment_report(spark, database), table_location(spark, f"{database}_enrolment_report"))
    held = [(name, "table") for name in SCHEMAS] + [(STATE_VIEW, "view")]
    rows = [(name, kind, spark.table(f"{database}.{name}").count()) for name, kind in held]
    return spark.createDataFrame(rows, "name string, kind string, rows long")
