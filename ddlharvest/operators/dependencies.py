"""What converted definitions refer to, and what that means for creating them.

A reference is the word FROM, JOIN, INTO or UPDATE, white space, and a name
`db.name`, each part plain or in double quotes. Comments and literals are not told
apart from other text. Names compare ignoring case, and a name stands for every
object that has it, whatever its type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ddlharvest import schemas as S
from ddlharvest.functions.graphs import levels, reach
from ddlharvest.functions.joins import sized
from ddlharvest.operators.catalog import catalog_objects
from ddlharvest.operators.definitions import attach_definitions, replies_for
from ddlharvest.operators.history import latest_successes

PART = r'(?:[\p{L}\p{Nd}_]++|"(?:[^"]++|"")+")'
# The name is looked ahead at, so that a reference inside a quoted name is found too.
REFERENCE = rf"(?<![\p{{L}}\p{{Nd}}_])(?i:from|join|into|update)(?=\s+({PART}\.{PART}))"


def name_of(db: Column, name: Column) -> Column:
    """The two parts of an object's name as they compare."""
    return F.struct(F.lower(db).alias("db"), F.lower(name).alias("object"))


def shown(name: Column) -> Column:
    return F.concat(name["db"], F.lit("."), name["object"])


def references(text: Column) -> Column:
    """The distinct names that a definition refers to."""

    def plain(part: Column) -> Column:
        inside = F.replace(F.substring(part, F.lit(2), F.length(part) - 2), F.lit('""'), F.lit('"'))
        return F.when(part.startswith('"'), inside).otherwise(part)

    def parts(reference: Column) -> Column:
        return name_of(*[plain(F.regexp_extract(reference, rf"^({PART})\.({PART})$", i)) for i in (1, 2)])

    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(REFERENCE), F.lit(1)), parts))


def converted_objects(history: DataFrame) -> DataFrame:
    """Objects with a converted definition: identity, `name` and `needs`, the names it refers to but its own.

    Written once, without the definitions, for the joins that follow.
    """
    latest = latest_successes(history, process=S.TRANSPILE).where("ddl_output <> ''")
    named = latest.select(*S.IDENTITY, name_of(F.col("db"), F.col("object")).alias("name"), references(F.col("ddl_output")).alias("needs"))
    return sized(named.withColumn("needs", F.array_remove("needs", F.col("name"))))


def needed_names(objects: DataFrame) -> DataFrame:
    """A row per object and name it needs, with `held`: whether some object has that name."""
    held = objects.select(F.col("name").alias("need")).distinct().withColumn("held", F.lit(True))
    needs = objects.select(*S.IDENTITY, "name", F.explode("needs").alias("need"))
    return sized(needs.join(held, "need", "left").withColumn("held", F.coalesce("held", F.lit(False))))


def apply_order(objects: DataFrame) -> DataFrame:
    """In which wave each of `converted_objects` can be created, and the names it misses.

    Objects of one wave need only objects of earlier waves. The wave is NULL if an
    object misses a name, lies on a cycle, or needs an object of which that is true.
    """
    needs = needed_names(objects)
    # A name that cannot be created, for want of another, leads to itself.
    links = needs.select(F.col("name").alias("node"), F.when(F.col("held"), F.col("need")).otherwise(F.col("name")).alias("to"))
    waves = levels(objects.select(F.col("name").alias("node")).distinct(), links)
    latest = needs.join(waves.withColumnRenamed("node", "need"), "need", "left").groupBy(*S.IDENTITY).agg(
        F.every(F.col("level").isNotNull()).alias("ready"), F.max("level").alias("level"),
        F.sort_array(F.collect_set(F.when(~F.col("held"), shown(F.col("need"))))).alias("missing"),
    )
    wave = F.when(F.col("ready").isNull(), 1).when(F.col("ready"), F.col("level") + 1).cast("int")
    missing = F.coalesce("missing", F.array().cast("array<string>"))
    same = [F.col(f"o.{c}").eqNullSafe(F.col(f"l.{c}")) for c in S.IDENTITY]
    return objects.alias("o").join(latest.alias("l"), same, "left").select(*[f"o.{c}" for c in S.IDENTITY], wave.alias("wave"), missing.alias("missing"))


def blocked_by_failures(objects: DataFrame, history: DataFrame) -> DataFrame:
    """Per missing name, how many of `converted_objects` need it directly, and how many at all.

    `reason` tells how far the missing object got: not converted, not extracted, or
    unknown to the history.
    """
    needs = needed_names(objects)
    users = needs.where("held").select(F.col("need").alias("name"), F.col("name").alias("user")).distinct()
    direct = needs.where("not held").select(shown(F.col("need")).alias("cause"), "name", *S.IDENTITY)
    # Causes and the names they keep from being created, step by step.
    behind = reach(direct.select("cause", "name"), lambda latest: latest.join(users, "name").select("cause", F.col("user").alias("name")))
    through = needs.where("held").join(behind.select("cause", F.col("name").alias("need")), "need").select("cause", *S.IDENTITY)
    blocked = direct.select("cause", *S.IDENTITY, F.lit(1).alias("own")).unionByName(through.withColumn("own", F.lit(0)))
    counts = (
        blocked.groupBy("cause", *S.IDENTITY).agg(F.max("own").alias("own"))
        .groupBy(F.col("cause").alias("name")).agg(F.sum("own").alias("direct"), F.count(F.lit(1)).alias("blocked"))
    )
    extraction = F.col("process") == S.EXTRACTION
    stage = F.when(extraction & (F.col("result") == S.SUCCESS), 2).when(extraction, 1).otherwise(0)
    got = history.groupBy(F.lower(F.concat("db", F.lit("."), "object")).alias("name")).agg(F.max(stage).alias("stage"))
    reason = F.when(F.col("stage") == 2, "not converted").when(F.col("stage") == 1, "not extracted").otherwise("unknown")
    return counts.join(got, "name", "left").select("name", reason.alias("reason"), "direct", "blocked")


def with_references(start: DataFrame, objects: DataFrame, replies: DataFrame, pass_number: int = 3) -> DataFrame:
    """`start` and everything its objects refer to at the source, directly or through others.

    `depth` is the least number of references that lead to an object. A name that
    neither `start` nor the catalog knows is returned in lower case, without a type.
    Each step fetches only the definitions of the objects found by the one before.
    """
    start = start.select(*S.IDENTITY).distinct()
    named = start.unionByName(catalog_objects(objects)).distinct().withColumn("name", name_of(F.col("db"), F.col("object")))
    known = sized(named)

    def follow(latest: DataFrame) -> DataFrame:
        asked = latest.where("object_type IS NOT NULL")
        texts = attach_definitions(asked, replies_for(asked, replies), pass_number)
        names = texts.select(F.explode(references(F.col("ddl_output"))).alias("name")).distinct()
        found = names.join(known, "name", "left")
        missing = F.col("object_type").isNull()
        return found.select(
            F.when(missing, F.col("name.db")).otherwise(F.col("db")).alias("db"),
            F.when(missing, F.col("name.object")).otherwise(F.col("object")).alias("object"), "object_type",
        )

    return reach(start, follow)
