"""Include and exclude lists: parsing, validation, wildcards and exclusion.

A list line is `db.name` with a type label, or `db.*` for a whole database.
Every value is trimmed of spaces once, on entry. A line is valid when its
object has exactly one dot with both parts non-empty and either the name is
`*` (a wildcard, whatever its type) or the type is one of the five labels,
case-sensitively. Invalid lines select nothing and are reported with a reason
by `rejected_entries`.

Explicit entries match case-sensitively; wildcards match database names
ignoring case. Set-valued results are joins, never driver loops, so the number
of queries does not grow with the number of wildcards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ddlharvest.functions.names import blank, fold, trim_spaces
from ddlharvest.operators.catalog import catalog_objects
from ddlharvest.schemas import OBJECT_TYPES
from ddlharvest.sources.tables import read_object_list


def _wild_key(c, ignore_case: bool):
    """How a wildcard's database is compared: folded to lower case by default."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(c) if ignore_case else c


def _split(lines: DataFrame) -> DataFrame:
    """Non-blank lines with parsed parts and the validity reason (NULL if valid)."""
    t = trim_spaces("object")
    dot = F.instr(t, ".")
    db = F.when(dot > 0, trim_spaces(F.substring(t, F.lit(1), dot - 1))).otherwise(t)
    name = F.when(dot > 0, trim_spaces(F.expr("substring(trim(object), instr(trim(object), '.') + 1)")))
    dots = F.length(t) - F.length(F.replace(t, F.lit("."), F.lit("")))
    typ = trim_spaces("object_type")
    reason = (
        F.when(t.isNull() | (dot == 0), F.lit("no_dot"))
        .when(dots > 1, F.lit("extra_dot"))
        .when((db == F.lit("")) | (name == F.lit("")), F.lit("empty_part"))
        .when((name != F.lit("*")) & (typ.isNull() | ~typ.isin(list(OBJECT_TYPES))), F.lit("bad_type"))
    )
    return read_object_list(lines).select(
        "line_no",
        F.col("object").alias("raw_object"),
        F.col("object_type").alias("raw_type"),
        db.alias("db"),
        name.alias("object"),
        typ.alias("object_type"),
        F.coalesce(name == F.lit("*"), F.lit(False)).alias("is_wildcard"),
        reason.alias("reason"),
    )


def parse_object_list(lines: DataFrame) -> DataFrame:
    """Each non-blank line split at its first dot into trimmed parts."""
    return _split(lines).select("line_no", "db", "object", "object_type", "is_wildcard")


def valid_entries(lines: DataFrame) -> DataFrame:
    """Valid lines: `line_no, db, object, object_type, is_wildcard`."""
    return _split(lines).filter(F.col("reason").isNull()).select(
        "line_no", "db", "object", "object_type", "is_wildcard"
    )


def rejected_entries(lines: DataFrame, list_name: str) -> DataFrame:
    """Lines of one list that select nothing, with the first failing reason."""
    return _split(lines).filter(F.col("reason").isNotNull()).select(
        F.lit(list_name).alias("list"),
        "line_no",
        F.col("raw_object").alias("object"),
        F.col("raw_type").alias("object_type"),
        "reason",
    )


def explicit_entries(lines: DataFrame) -> DataFrame:
    """Valid non-wildcard lines as `(line_no, db, object, object_type)`."""
    return valid_entries(lines).filter(~F.col("is_wildcard")).drop("is_wildcard")


def filter_by_type(lines: DataFrame, object_type: str = "table") -> DataFrame:
    """Valid explicit lines of exactly one type; the catalog is not consulted."""
    return explicit_entries(lines).filter(F.col("object_type") == F.lit(object_type)).select(
        "line_no", "db", "object"
    )


def wildcard_databases(lines: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Distinct databases named by valid `db.*` lines, lower-cased unless `ignore_case` is off."""
    return (
        valid_entries(lines)
        .filter(F.col("is_wildcard"))
        .select(_wild_key("db", ignore_case).alias("db_lower"))
        .dropDuplicates(["db_lower"])
    )


def expand_wildcards(lines: DataFrame, objects: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Catalog objects (five kinds, any database kind) of the wildcard databases.

    A semi join on the (by default folded) database name; each object appears
    once however many wildcards reach it.
    """
    wild = wildcard_databases(lines, ignore_case)
    cat = catalog_objects(objects)
    return (
        cat.join(wild, _wild_key(cat["db"], ignore_case) == wild["db_lower"], "left_semi")
        .dropDuplicates(["db", "object", "object_type"])
    )


def union_list_entries(lines: DataFrame, objects: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Wildcard expansions and valid explicit lines, duplicates kept."""
    expanded = expand_wildcards(lines, objects, ignore_case).withColumn("origin", F.lit("wildcard"))
    explicit = explicit_entries(lines).select(
        "db", "object", "object_type", F.lit("explicit").alias("origin")
    )
    return expanded.unionByName(explicit)


def resolve_list(lines: DataFrame, objects: DataFrame, ignore_case: bool = True) -> DataFrame:
    """The concrete `(db, object, object_type)` rows a list names."""
    return union_list_entries(lines, objects, ignore_case).drop("origin")


def exclusion_sets(exclude_lines: DataFrame, ignore_case: bool = True) -> tuple[DataFrame, DataFrame]:
    """Distinct explicit identities and wildcard databases to exclude."""
    valid = valid_entries(exclude_lines)
    explicit = valid.filter(~F.col("is_wildcard")).select("db", "object", "object_type").distinct()
    wild = valid.filter(F.col("is_wildcard")).select(_wild_key("db", ignore_case).alias("db_lower")).distinct()
    return explicit, wild


def apply_exclusions(candidates: DataFrame, exclude_lines: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Candidates less those an exclude line names.

    Two equi anti joins: explicit entries on `(db, object, object_type)`
    case-sensitively, wildcards on the database, folded unless `ignore_case`
    is off. Candidate duplicates are kept. Writing it as one join with `OR`
    would plan a nested loop.
    """
    explicit, wild = exclusion_sets(exclude_lines, ignore_case)
    kept = candidates.join(explicit, ["db", "object", "object_type"], "left_anti")
    return kept.join(wild, _wild_key(kept["db"], ignore_case) == wild["db_lower"], "left_anti")


def include_exclude_conflicts(include_lines: DataFrame, exclude_lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Included objects the exclude list removes, with the kind of entry that did."""
    candidates = resolve_list(include_lines, objects).distinct()
    explicit, wild = exclusion_sets(exclude_lines)
    flagged = (
        candidates.join(explicit.withColumn("_x", F.lit(True)), ["db", "object", "object_type"], "left")
        .withColumn("_db_lower", F.lower("db"))
        .join(wild.withColumn("_w", F.lit(True)), F.col("_db_lower") == wild["db_lower"], "left")
    )
    x = F.coalesce(F.col("_x"), F.lit(False))
    w = F.coalesce(F.col("_w"), F.lit(False))
    rule = F.when(x & w, "both").when(x, "explicit").otherwise("wildcard")
    return flagged.filter(x | w).select("db", "object", "object_type", rule.alias("rule"))


def exclude_line_effect(exclude_lines: DataFrame, inventory: DataFrame) -> DataFrame:
    """How many inventory rows each valid exclude line removes.

    Inventory rows meet the lines through an inner join and a semi join that
    Spark can build on the small list side, so only matching rows are counted;
    per-database counts for wildcards are combined map-side.
    """
    valid = valid_entries(exclude_lines)
    explicit = valid.filter(~F.col("is_wildcard")).select("line_no", "db", "object", "object_type")
    hits = explicit.join(inventory, ["db", "object", "object_type"]).groupBy("line_no").agg(
        F.count(F.lit(1)).alias("_n")
    )
    wild = valid.filter(F.col("is_wildcard")).select("line_no", F.lower("db").alias("db_lower"))
    reached = inventory.join(wild.select("db_lower").distinct(), F.lower(inventory["db"]) == F.col("db_lower"), "left_semi")
    per_db = reached.groupBy(F.lower("db").alias("db_lower")).agg(F.count(F.lit(1)).alias("_n"))
    counts = hits.unionByName(wild.join(per_db, "db_lower").select("line_no", "_n"))
    raw = exclude_lines.select("line_no", "object", "object_type")
    return (
        raw.join(valid.select("line_no"), "line_no", "left_semi")
        .join(counts, "line_no", "left")
        .select("line_no", "object", "object_type", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("removes"))
    )


def unmatched_includes(include_lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Valid explicit include lines that name no catalog object of that type.

    Catalog rows are first reduced to those an include line names (a semi join
    built on the list side), so the catalog is not shuffled to answer it.
    """
    explicit = explicit_entries(include_lines)
    keys = ["db", "object", "object_type"]
    named = catalog_objects(objects).join(explicit.select(*keys).distinct(), keys, "left_semi").distinct()
    return explicit.join(named, keys, "left_anti").select("line_no", "db", "object", "object_type")


def wildcard_coverage(
    include_lines: DataFrame, exclude_lines: DataFrame, databases: DataFrame, objects: DataFrame
) -> DataFrame:
    """Per list and wildcard database: lines, objects reached and database kind."""
    def wild_lines(lines: DataFrame, name: str) -> DataFrame:
        return (
            valid_entries(lines)
            .filter(F.col("is_wildcard"))
            .groupBy(F.lower("db").alias("db_lower"))
            .agg(F.count(F.lit(1)).alias("lines"))
            .withColumn("list", F.lit(name))
        )

    wild = wild_lines(include_lines, "include").unionByName(wild_lines(exclude_lines, "exclude"))
    cat = catalog_objects(objects)
    reached = cat.join(wild.select("db_lower").distinct(), F.lower(cat["db"]) == F.col("db_lower"), "left_semi")
    per_db = (
        reached.dropDuplicates(["db", "object", "object_type"])
        .groupBy(F.lower("db").alias("db_lower"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    kinds = databases.select(fold("database_name").alias("db_lower"), "db_kind").dropDuplicates(["db_lower"])
    return (
        wild.join(per_db, "db_lower", "left")
        .join(kinds, "db_lower", "left")
        .select(
            "list",
            "db_lower",
            F.col("lines").cast("bigint").alias("lines"),
            F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("objects"),
            "db_kind",
        )
    )


def exclusion_drift(exclude_lines: DataFrame, databases: DataFrame, objects: DataFrame) -> DataFrame:
    """Valid exclude lines whose database or object the catalog no longer has.

    Names compare ignoring case and the line's type plays no part. A wildcard on
    a known database is not gone, even if the database holds no objects.
    """
    raw = exclude_lines.select("line_no", F.col("object").alias("_object"), F.col("object_type").alias("_type"))
    lines = valid_entries(exclude_lines).select("line_no", "is_wildcard", fold("db").alias("_db"), fold("object").alias("_name")).join(raw, "line_no")
    known = databases.select(fold("database_name").alias("_db"), F.lit(True).alias("_has_db")).distinct()
    named = objects.select(fold("database_name").alias("_db"), fold("table_name").alias("_name"), F.lit(True).alias("_has_object")).distinct()
    missing = F.when(F.col("_has_db").isNull(), F.lit("database")).when(~F.col("is_wildcard") & F.col("_has_object").isNull(), F.lit("object"))
    found = lines.join(known, "_db", "left").join(named, ["_db", "_name"], "left").withColumn("missing", missing)
    return found.filter(F.col("missing").isNotNull()).select("line_no", F.col("_object").alias("object"), F.col("_type").alias("object_type"), "missing")
