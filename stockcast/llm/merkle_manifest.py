"""A signed-off list of documents: one root digest that changes with any of them, and short proofs of membership.

Every row becomes a leaf digest. Per group, leaves in order are hashed in runs of 16 into parents until one
node is left; the groups' nodes are hashed likewise into the root. Each parent is stored as a record from its
digest to its children's digests. A proof is found by descending from the root through these records, taking
at each the child that the digits of the leaf's rank (to the base 16) choose and keeping the others; turned
round, those are the siblings from the leaf up. Leaves below one parent descend together, so no record is
asked for more than once a parent, and long paths meet the leaves only in the last step.

Rows are ordered by id, null first, then by digest, so repeated rows are leaves of their own side by side, and a
rerun gives the same root. A null group is the first one. An empty table has no leaves and no root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcast.llm.columns import broadcast_up_to
from stockcast.plans.workspace import run_folder

FAN_OUT = 16
#: Runs of consecutive rows whose first ranks are sent to all tasks; beyond this they are joined by shuffle.
BROADCAST_RUNS = 50_000

PATH = "array<struct<before: string, after: string>>"


def content(column: str) -> Column:
    """A value as its length in bytes, a colon and the value, so neighbours can't be confused; null is a dash."""
    value = F.col(column).cast("string")
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def leaf_digest(*columns: str) -> Column:
    return F.sha2(F.concat(*map(content, columns)), 256)


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def ranked(rows: DataFrame, folder: str) -> DataFrame:
    """Adds each row's ``rank`` (from 0) in its ``group`` by ``place`` and ``digest``, and the group's ``size``.

    Rows are sorted over all tasks and numbered within each; a large group spans many tasks.
    """
    order = ["group", "place", "digest"]
    numbered = _stored(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("number", F.monotonically_increasing_id()),
        f"{folder}/ranked",
    ).withColumn("task", F.shiftright("number", 33))
    runs = numbered.groupBy("group", "task").agg(F.min("number").alias("first"), F.count("*").alias("n"))
    group = Window.partitionBy("group")
    runs = runs.select(
        "group", "task", "first", (F.sum("n").over(group.orderBy("task")) - F.col("n")).alias("earlier"),
        F.sum("n").over(group).alias("size"),
    )
    found = numbered.join(broadcast_up_to(runs, BROADCAST_RUNS), ["group", "task"])
    rank = F.col("number") - F.col("first") + F.col("earlier")
    return _stored(found.withColumn("rank", rank).drop("number", "task", "first", "earlier"), f"{folder}/leaves")


def store_parents(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """Records of every level above the ranked leaves: ``group``, ``size``, ``rank``, ``digest``, ``children``."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, nodes, span = [], leaves, 1
    while span < largest:
        run = F.floor(F.col("rank") / FAN_OUT).alias("rank")
        parents = nodes.where(F.col("size") > span).groupBy("group", "size", run).agg(
            F.sort_array(F.collect_list(F.struct("rank", "digest")))["digest"].alias("children")
        )
        nodes = _stored(
            parents.withColumn("digest", F.sha2(F.array_join("children", ""), 256)), f"{folder}/level={len(levels) + 1}"
        )
        levels.append(nodes)
        span *= FAN_OUT
    return levels


def tops(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """The one node that is left of each group."""
    columns = ["group", "size", "digest"]
    found = leaves.where("size = 1").select(columns)
    for k, nodes in enumerate(levels, 1):
        found = found.union(nodes.where((F.col("size") > FAN_OUT ** (k - 1)) & (F.col("size") <= FAN_OUT**k)).select(columns))
    return found


def _without(children: Column, digit: Column) -> Column:
    """The children on both sides of the chosen one."""
    digit = digit.cast("int")
    return F.struct(
        F.array_join(F.slice(children, F.lit(1), digit), "").alias("before"),
        F.array_join(F.slice(children, digit + 2, F.lit(FAN_OUT)), "").alias("after"),
    )


def descend(leaves: DataFrame, levels: list[DataFrame], starts: DataFrame, folder: str) -> DataFrame:
    """Adds each leaf's ``path``, its siblings level by level from its own up, and its group's last node as ``top``.

    ``starts`` has that node of every group: ``group``, ``size``, ``digest`` and the ``path`` from there on.
    What is asked for below each level is stored, so no plan spans more than one level. Neighbours share most of
    their paths, which makes files far smaller than their rows; joins are therefore pinned to sort-merge, or Spark
    would take such rows for a small table and send them through the driver.
    """
    starts = starts.select("group", "size", F.lit(0).cast("long").alias("rank"), "digest", "path", F.col("digest").alias("top"))
    alone = leaves.where("size = 1").join(starts.select("group", "path", "top").hint("merge"), "group")
    asked = opened = None
    for k in range(len(levels), 0, -1):
        begin = starts.where((F.col("size") > FAN_OUT ** (k - 1)) & (F.col("size") <= FAN_OUT**k))
        asked = begin if asked is None else asked.unionByName(begin)
        opened = asked.join(levels[k - 1].select("digest", "children").dropDuplicates(["digest"]).hint("merge"), "digest")
        if k == 1:
            break
        chosen = opened.select("group", "size", "rank", "path", "top", "children", F.posexplode("children").alias("digit", "digest"))
        below = chosen.select(
            "group", "size", (F.col("rank") * FAN_OUT + F.col("digit")).alias("rank"), "digest",
            F.concat(F.array(_without(F.col("children"), F.col("digit"))), "path").alias("path"), "top",
        )
        asked = _stored(below, f"{folder}/asked={k - 1}")
    if opened is None:
        return alone
    # The last records stay whole until they meet the leaves: a path is far longer than a leaf.
    parents = opened.select("group", F.col("rank").alias("run"), "children", F.col("path").alias("above"), "top")
    asking = leaves.where("size > 1").withColumn("run", F.floor(F.col("rank") / FAN_OUT))
    found = asking.join(parents.hint("merge"), ["group", "run"]).withColumn(
        "path", F.concat(F.array(_without(F.col("children"), F.col("rank") % FAN_OUT)), "above")
    )
    return found.select(alone.columns).union(alone)


def siblings(path: Column) -> Column:
    """The digests of a path in one text, from the leaf's level up, each level from left to right."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), "")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest leads to along a path."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def membership(leaves: DataFrame, group: str, place: str, digest: str) -> DataFrame:
    """All ``leaves`` with the ``subroot`` of their group, the ``root`` and the ``path`` between leaf and root.

    The records are stored as Parquet under the shared folder. Columns of the input keep their names.
    """
    spark = leaves.sparkSession
    folder = run_folder(spark, "manifest")
    # A null group comes first and differs from the empty text.
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    given = F.struct(*(F.col(f"`{c}`") for c in leaves.columns)).alias("given")
    rows = _stored(leaves.select(key.alias("group"), F.col(place).alias("place"), F.col(digest).alias("digest"), given), f"{folder}/leaves")
    members = ranked(rows, f"{folder}/members")
    levels = store_parents(members, f"{folder}/members")
    subroots = tops(members, levels).select(F.lit("").alias("group"), F.col("group").alias("place"), "digest", F.col("size").alias("members"))
    groups = ranked(subroots, f"{folder}/groups")
    upper = store_parents(groups, f"{folder}/groups")
    root = tops(groups, upper).withColumn("path", F.array().cast(PATH))
    above = descend(groups, upper, root, f"{folder}/groups")
    starts = _stored(above.select(F.col("place").alias("group"), F.col("members").alias("size"), "digest", "path"), f"{folder}/starts")
    top = root.select("digest").first()
    found = descend(members, levels, starts, f"{folder}/members")
    return found.select("given.*", F.col("top").alias("subroot"), F.lit(top and top[0]).alias("root"), "path")


def verified_documents(docs: DataFrame, received: str = "text") -> DataFrame:
    """Every document's place in the manifest of ``docs``, and whether its text as ``received`` still belongs there.

    ``folded_root`` is what the received document leads to along the path of the listed one.
    """
    listed = ["doc_id", "source", "lang", "n_chars", "text"]
    leaves = docs.select(
        "doc_id", "source", leaf_digest(*listed).alias("leaf"), leaf_digest(*listed[:-1], received).alias("received_leaf")
    )
    found = membership(leaves, group="source", place="doc_id", digest="leaf")
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("path")), 256).alias("proof_sha256"),
        folded(F.col("received_leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
