"""A Merkle manifest of a dataset: one root hash for all rows, and for each row a proof that it belongs to it.

Rows are leaves.  Within each part of the dataset, every ``FAN`` neighbouring nodes are hashed into one until a
single node remains, the part's root; the parts' roots are hashed into the dataset's root in the same way.

The tree is built by grouping.  A leaf's rank has a digit for each level, and grouping by all but the last digit collects the
children of a node as nested structs, with the digits grouped away one after another.  This happens within blocks of
``FAN ** DEPTH`` leaves, which bounds each row and shares one shuffle among all levels of a block.  The blocks' roots are the leaves of the
next round, a few hundred times fewer.  Proofs are handed down from there: exploding the nested children brings each
its siblings, with no join below the blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skywatts.session import TemporaryTables

#: Children of a node, and levels within a block.
FAN, DEPTH = 8, 3


def joined_hash(parts: Column) -> Column:
    """SHA-256 of an array of strings in a row, as lower-case hexadecimal digits."""
    return F.sha2(F.array_join(parts, ""), 256)


def row_hash(*values: Column) -> Column:
    """Hash of a row's values: each one's length in bytes, a colon and the value as text; ``-`` if null."""
    text = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def ordered_key(value: Column) -> Column:
    """A string that sorts as ``value`` does bytewise, with null first, and is never null."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def _numbered(nodes: DataFrame, order: list[str], tables: TemporaryTables) -> DataFrame:
    """Adds each node's ``rank`` within its ``part`` and the part's ``height`` in levels.

    Nodes are sorted over all tasks.  The rank is a node's place in its task plus the part's nodes in
    earlier tasks, so no part is gathered in one task.
    """
    sorted_nodes = nodes.repartitionByRange("part", *order).sortWithinPartitions("part", *order)
    sorted_nodes = tables.store(sorted_nodes.withColumn("at", F.monotonically_increasing_id()))
    task = F.shiftright("at", 33).alias("task")
    runs = sorted_nodes.groupBy("part", task).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    part = Window.partitionBy("part")
    earlier = F.coalesce(F.sum("n").over(part.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One level for each digit that the last rank has.
    size = F.sum("n").over(part)
    height = F.when(size > 1, F.length(F.conv(size - 1, 10, FAN))).otherwise(0)
    runs = runs.select("part", "task", (earlier - F.col("first")).alias("shift"), height.alias("height"))
    found = sorted_nodes.withColumn("task", task).join(runs, ["part", "task"])
    return found.withColumn("rank", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def _rolled(nodes: DataFrame, done: int) -> DataFrame:
    """One row per block of nodes: its rank, its hash, and in ``kids`` its nodes, nested by level.

    ``nodes`` has part, height, rank, hash and kids; ``done`` levels are below them.  A part's levels end where
    one node remains, which then stays as it is.
    """
    nodes = nodes.withColumn("block", F.floor(F.col("rank") / FAN**DEPTH)).repartition("part", "block")
    for level in range(done, done + DEPTH):
        kid = F.struct((F.col("rank") % FAN).alias("digit"), "hash", "kids")
        kids = F.array_sort(F.collect_list(kid)).alias("kids")
        nodes = nodes.groupBy("part", "height", "block", F.floor(F.col("rank") / FAN).alias("rank")).agg(kids)
        hashed = F.when(F.col("height") > level, joined_hash(F.col("kids.hash"))).otherwise(F.col("kids")[0]["hash"])
        nodes = nodes.withColumn("hash", hashed)
    return nodes.drop("block")


def _climbed(nodes: DataFrame, order: list[str], tables: TemporaryTables) -> list[DataFrame]:
    """Blocks of nodes, blocks of these blocks and so on, until each part has one.

    ``nodes`` has part, hash, the columns of ``order`` and ``row``, a struct that goes along.
    """
    ranked = _numbered(nodes, order, tables).withColumnRenamed("row", "kids")
    rounds = [tables.store(_rolled(ranked, 0))]
    height = rounds[0].agg(F.max("height")).first()[0] or 0
    for done in range(DEPTH, height, DEPTH):
        blocks = rounds[-1].select("part", "height", "rank", "hash", F.lit(None).cast("int").alias("kids"))
        rounds.append(tables.store(_rolled(blocks, done)))
    return rounds


def _proved(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The nodes that were climbed from, as ``hash`` and ``row``, with their ``proof``.

    ``tops`` has each part's proof above its root; its other columns go along.
    """
    above = rounds[-1].join(tops, "part")
    carried = [c for c in tops.columns if c not in ("part", "proof")]
    for number in reversed(range(len(rounds))):
        for level in reversed(range(number * DEPTH, (number + 1) * DEPTH)):
            all_hashes = F.transform("kids", lambda kid: kid["hash"]).alias("all")
            one = above.select("part", "height", "rank", "proof", *carried, all_hashes, F.posexplode("kids").alias("i", "kid"))
            before, after = F.slice("all", F.lit(1), F.col("i")), F.slice("all", F.col("i") + 2, F.lit(FAN))
            siblings = F.array(F.struct(before.alias("before"), after.alias("after")))
            proof = F.when(F.col("height") > level, F.concat(siblings, "proof")).otherwise(F.col("proof")).alias("proof")
            rank = (F.col("rank") * FAN + F.col("kid.digit")).alias("rank")
            above = one.select("part", "height", rank, proof, *carried, "kid.hash", "kid.kids")
        if number:
            above = rounds[number - 1].join(above.drop("height", "hash", "kids"), ["part", "rank"])
    return above.withColumnRenamed("kids", "row").select("hash", "row", "proof", *carried)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's hash and the siblings in its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, level: joined_hash(F.concat(level["before"], F.array(node), level["after"])))


def dataset_manifest(leaves: DataFrame, part: str, order: str, tables: TemporaryTables, leaf: str = "leaf") -> DataFrame:
    """Adds each row's ``proof``, its part's root ``subroot`` and the dataset's ``root``.

    ``leaves`` has each row's hash in column ``leaf``; a part's rows follow each other by ``order``, nulls first, and rows that share it by their hash.
    Parts are in the order of their names as bytes, null first.  A proof has one entry for each hashing from the leaf
    to the root, with the siblings ``before`` and ``after`` the node, none where a node was alone.
    All columns go along and must be of types that can be compared, so leave long texts out; ``proof``, ``subroot`` and ``root`` replace columns of these names.
    The result reads stored tables of ``tables`` and must be used before these are removed.  Without rows, it is empty.
    """
    row = F.struct(*(c for c in leaves.columns if c not in ("proof", "subroot", "root"))).alias("row")
    nodes = leaves.select(ordered_key(F.col(part)).alias("part"), F.col(leaf).alias("hash"), F.col(order).alias("order"), row)
    rounds = _climbed(tables.store(nodes), ["order", "hash"], tables)

    parts = rounds[-1].select(F.lit("").alias("part"), "hash", F.col("part").alias("order"), F.struct("part").alias("row"))
    part_rounds = _climbed(parts, ["order"], tables)
    nothing = F.lit([]).cast("array<struct<before:array<string>,after:array<string>>>").alias("proof")
    tops = _proved(part_rounds, part_rounds[-1].select("part", F.col("hash").alias("root"), nothing))
    tops = tables.store(tops.select("row.part", "proof", "root", F.col("hash").alias("subroot")))
    return _proved(rounds, tops).select("row.*", "proof", "subroot", "root")
