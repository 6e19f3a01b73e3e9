"""People recorded more than once under different learner ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.operators.graph import bipartite_components
from campuslake.plans.context import RunContext
from campuslake.sources.sinks import stored


def plain_name(*parts: str) -> Column:
    """Names in lower case without white space around them, joined by one space."""
    return F.lower(F.concat_ws(" ", *[F.regexp_replace(F.coalesce(p, F.lit("")), r"(?U)^\s+|\s+$", "") for p in parts]))


def spellings(name: Column) -> Column:
    """Keys that two names share only if one character at most tells them apart.

    ``place`` is 0 for the name itself and for what is left of it without any
    one of its characters; a link counts there only where some record has that
    text as its whole name (``whole``).  The other keys also say which character was left
    out, so all names with such a key in common differ at that one place.
    """
    def without(i: Column) -> Column:
        return F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))

    places = F.sequence(F.lit(1), F.length(name))
    return F.concat(
        F.array(F.struct(F.lit(0).alias("place"), name.alias("text"), F.lit(True).alias("whole"))),
        F.transform(places, lambda i: F.struct(F.lit(0).alias("place"), without(i).alias("text"), F.lit(False).alias("whole"))),
        F.transform(places, lambda i: F.struct(i.alias("place"), without(i).alias("text"), F.lit(True).alias("whole"))),
    )


def repeated_people(records: DataFrame) -> DataFrame:
    """Records of people who have two or more: ``student_id``, ``person_id`` and the person's number of ``records``.

    Two records are of one person when they have the same birth date and their
    names differ by one inserted, missing or other character at most, or
    when others link them.  ``person_id`` is the person's greatest id.

    Records meet through the spellings that they share, never pair by pair, so
    a common name or a placeholder birth date costs one row for each record.
    """
    named = records.select("student_id", "dob", plain_name("first_name", "surname").alias("name"))
    keys = named.where(F.col("dob").isNotNull()).select("student_id", "dob", F.explode(spellings(F.col("name"))).alias("key"))
    keys = keys.select("student_id", F.struct("dob", "key.place", "key.text").alias("spelling"), "key.whole")
    shared = keys.groupBy("spelling").agg(F.count(F.lit(1)).alias("n"), F.bool_or("whole").alias("whole")).where("n > 1 and whole")
    links = stored(keys.join(shared, "spelling", "left_semi").select("student_id", "spelling").distinct(), "shared-spellings")
    people = bipartite_components(links, "student_id", "spelling")
    sizes = people.groupBy("component").agg(F.max("student_id").alias("person_id"), F.count(F.lit(1)).alias("records"))
    return people.join(sizes.where("records > 1"), "component").select("student_id", "person_id", "records")


def duplicate_learners(spark: SparkSession, root: str) -> DataFrame:
    """Learners who seem to be recorded under several ids; see ``repeated_people``."""
    return repeated_people(RunContext(spark, root).tables.learners)
