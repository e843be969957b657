"""SQL access to the lake: one temporary view per dataset and read-only queries with bound parameters."""

from __future__ import annotations

from collections.abc import Iterator

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.sql import DataFrame, SparkSession

from huddle.sources.lake import CURATED, STAGED, Lake

# Legacy view names kept for existing SQL: alias -> curated dataset.
LEGACY_ALIASES = {"players": "player_profiles", "team_stats": "team_performance"}


def lake_views(lake: Lake, names: set[str] | None = None) -> dict[str, tuple[str, DataFrame]]:
    """Zone and table of each view: curated datasets by stem, then staged ones whose name is still free, then the
    legacy aliases unless taken. Unreadable datasets are skipped. `names` (in lower case) limits what is read.
    """
    taken: dict[str, tuple[str, DataFrame]] = {}

    def take(view: str, zone: str, dataset: str) -> None:
        if view in taken or (names is not None and view.lower() not in names):
            return
        try:
            df = lake.read(zone, dataset)
            df.schema  # forces the footer read, so broken datasets are skipped here
        except Exception:
            return
        taken[view] = (zone, df)

    for zone in (CURATED, STAGED):
        for name in lake.datasets(zone):
            take(name, zone, name)
    for alias, target in LEGACY_ALIASES.items():
        take(alias, CURATED, target)
    return taken


def register_lake_views(lake: Lake) -> DataFrame:
    """Register every view of :func:`lake_views` and return one row for each: view_name, zone, rows."""
    rows = []
    for name, (zone, df) in lake_views(lake).items():
        df.createOrReplaceTempView(name)
        rows.append((name, zone, df.count()))
    return lake.spark.createDataFrame(rows, "view_name string, zone string, rows bigint").orderBy("view_name")


# What a query may consist of. Any other node of a parsed plan (commands, names built at run time, ...) is refused.
ALLOWED_NODES = {
    "Aggregate", "Distinct", "Except", "Filter", "Generate", "GlobalLimit", "Intersect", "Join", "LateralJoin", "LocalLimit",
    "LocalRelation", "Offset", "OneRowRelation", "Pivot", "Project", "Sample", "Sort", "SubqueryAlias", "Union", "UnresolvedHaving",
    "UnresolvedInlineTable", "UnresolvedRelation", "UnresolvedSubqueryColumnAliases", "UnresolvedTVFAliases",
    "UnresolvedTableValuedFunction", "UnresolvedWith", "Unpivot", "UnresolvedOrdinal", "WithWindowDefinition",
}
# Built-in functions that run any Java method, and an expression that names its function only at run time.
REFUSED_FUNCTIONS = {"java_method", "reflect", "try_reflect"}
REFUSED_EXPRESSIONS = {"ExpressionWithUnresolvedIdentifier"}


def _parts(spark: SparkSession, value: object) -> Iterator[tuple[str, object]]:
    """Class name and object of everything a parsed plan is made of: nodes, expressions, and what lies in their fields.

    All of them are Scala products, and so are pairs, options and lists; other sequences are walked by index.
    """
    gateway = spark.sparkContext._gateway
    todo = [value]
    while todo:
        value = todo.pop()
        if not isinstance(value, JavaObject):
            continue
        if is_instance_of(gateway, value, "scala.collection.Seq"):
            todo += [value.apply(i) for i in range(value.size())]
        elif is_instance_of(gateway, value, "scala.collection.Map"):
            todo.append(value.toSeq())
        elif is_instance_of(gateway, value, "scala.Product"):
            yield value.getClass().getSimpleName(), value
            if not is_instance_of(gateway, value, "org.apache.spark.sql.types.DataType"):
                todo += [value.productElement(i) for i in range(value.productArity())]


def _names(parts: JavaObject) -> list[str]:
    return [parts.apply(i).lower() for i in range(parts.size())]


def names_read(spark: SparkSession, sql: str) -> set[str] | None:
    """The names, in lower case, of the views that a read-only query reads; None if `sql` is anything else.

    Spark's own parser has to read `sql` as one query (SELECT / WITH ... SELECT / VALUES), made of known kinds
    of nodes only. Functions have to be Spark's built-in ones, and relations plain names, not paths.
    """
    jvm, names = spark.sparkContext._jvm, set()
    try:
        plan = spark._jsparkSession.sessionState().sqlParser().parseQuery(sql)
    except Exception:
        return None
    builtin = {str(f) for f in jvm.org.apache.spark.sql.catalyst.analysis.FunctionRegistry.functionSet().mkString("\n").split("\n")}
    for kind, part in _parts(spark, plan):
        if is_instance_of(spark.sparkContext._gateway, part, "org.apache.spark.sql.catalyst.plans.logical.LogicalPlan"):
            if kind not in ALLOWED_NODES:
                return None
            if kind == "UnresolvedRelation":
                name = _names(part.multipartIdentifier())
                if len(name) != 1:
                    return None
                names.add(name[0])
        elif kind in REFUSED_EXPRESSIONS:
            return None
        elif kind == "UnresolvedFunction":
            name = _names(part.nameParts())
            if len(name) != 1 or name[0] in REFUSED_FUNCTIONS or name[0] not in builtin:
                return None
    return names


def is_read_only(spark: SparkSession, sql: str) -> bool:
    """True when `sql` is one query over views that changes nothing and calls nothing outside Spark."""
    return names_read(spark, sql) is not None


def query_sql(spark: SparkSession, sql: str, args: list | dict | None = None, lake: Lake | None = None) -> DataFrame:
    """Run a read-only SQL query with bound parameters (`?` or `:name`) over the views of `lake` and of the session."""
    names = names_read(spark, sql)
    if names is None:
        raise ValueError("only a single read-only query over views, with built-in functions, is allowed")
    if lake is not None:
        for name, (_, df) in lake_views(lake, names).items():
            df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args) if args else spark.sql(sql)
