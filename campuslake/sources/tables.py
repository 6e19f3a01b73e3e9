"""Reading the college extract with its declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campuslake.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """An input file whose columns or types differ from the declaration."""


def schema_problems(name: str, df: DataFrame) -> list[str]:
    """Differences between a table as found and as declared (empty when equal)."""
    declared = {f.name: f.dataType for f in SCHEMAS[name].fields}
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = [f"missing column {c}" for c in declared if c not in found]
    problems += [f"unexpected column {c}" for c in found if c not in declared]
    problems += [
        f"column {c} is {found[c].simpleString()}, declared {t.simpleString()}"
        for c, t in declared.items()
        if c in found and found[c] != t
    ]
    return problems


def read_table(spark: SparkSession, path: str, name: str, strict: bool = False) -> DataFrame:
    """Read one Parquet table with its declared schema.

    Reads use the declaration directly, so no schema-inference job runs and
    Spark fails the scan if a file stores a column with an incompatible
    type.  With ``strict`` the file's own schema is first compared with the
    declaration (names and types; Parquet does not enforce nullability) and
    the read is refused on any difference, including missing or extra
    columns.
    """
    if strict:
        problems = schema_problems(name, spark.read.parquet(path))
        if problems:
            raise SchemaMismatch(f"{name} at {path}: " + "; ".join(problems))
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Tables:
    """The input tables of one extract, each read once per job.

    ``root`` is a folder with one ``<name>.parquet`` per table, or the name of
    a database whose tables and views have these names.  Tables are read lazily
    with their declared schemas, so a job touches only what it needs; with
    ``strict`` every file's schema is checked against the declaration first.
    """

    def __init__(self, spark: SparkSession, root: str, strict: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.strict = strict
        self.named = "/" not in self.root and ":" not in self.root and spark.catalog.databaseExists(self.root)
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(f"unknown table {name}")
        if name not in self._frames:
            self._frames[name] = self._read_named(name) if self.named else read_table(self.spark, self.path(name), name, self.strict)
        return self._frames[name]

    def _read_named(self, name: str) -> DataFrame:
        """A table or view of the database, which must have the declared columns and types."""
        df = self.spark.table(f"`{self.root}`.`{name}`")
        if problems := schema_problems(name, df):
            raise SchemaMismatch(f"{self.root}.{name}: " + "; ".join(problems))
        return df.select(*SCHEMAS[name].names)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self[name]
        raise AttributeError(name)
