"""A Merkle manifest of all documents, and a proof for each of them.

Every document is a leaf. The leaves of one language, in the order of their
ids, form a tree in which up to eight neighbours share a parent; the roots of
the languages form one more tree, whose root stands for the whole data set.
All levels are stored as node rows that name their parent. A recursive query
then climbs from each leaf to the root. On the way it gathers the siblings,
which are the leaf's proof, and folds a digest of the document as it is found
now; where that ends at another root, the document was changed.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .row_numbers import number_rows

#: Children of a node: 2 ** FANOUT_BITS.
FANOUT_BITS = 3

#: A block is what lies below a node of this level. Each block has its own copy of the few nodes above it, so no join brings more than its 4096 leaves together.
BLOCK_LEVEL = 4

#: A row climbs for the leaves under one parent, which share all further siblings.
CLIMB = """
WITH RECURSIVE climb(run, folded, siblings, tree, block, level, parent, place) AS (
    SELECT run, folded, X'', tree, block, level, parent, place FROM {runs}
    UNION ALL
    SELECT
        c.run,
        transform(c.folded, f -> unhex(sha2(lower(hex(concat(substring(n.children, 1, 32 * c.place), f, substring(n.children, 32 * c.place + 33)))), 256))),
        concat(c.siblings, substring(n.children, 1, 32 * c.place), substring(n.children, 32 * c.place + 33)),
        c.tree, c.block, c.level + 1, n.parent, n.place
    FROM climb c JOIN {nodes} n ON n.tree = c.tree AND n.block = c.block AND n.level = c.level AND n.node = c.parent
)
SELECT run, folded, siblings FROM climb WHERE parent IS NULL
"""


def document_digest(text: Column) -> Column:
    """Digest of a row of doc_id, source, lang, n_chars and the given text, each with its length in bytes, or ``-`` for null."""
    fields = [F.col("doc_id").cast("string"), F.col("source"), F.col("lang"), F.col("n_chars").cast("string"), text]
    framed = [F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in fields]
    return F.unhex(F.sha2(F.concat(*framed).cast("binary"), 256))


def lower_case_some(text: Column) -> Column:
    """The text in lower case (A-Z only) in about a third of the documents, by the checksum of the id: a change to detect."""
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, F.lit(False))
    return F.when(changed, F.translate(text, string.ascii_uppercase, string.ascii_lowercase)).otherwise(text)


def _levels(nodes: DataFrame) -> DataFrame:
    """All nodes above ``nodes`` (tree, node, digest, width), where width counts the nodes of that level in the tree.

    Nodes keep their digests and those of their children in order. Every
    level is written before the next one, which has an eighth of its rows.
    """
    spark = nodes.sparkSession
    fields = "tree long, level int, node long, width long, digest binary, children binary"
    levels = [spark.createDataFrame([], fields)]
    while not (nodes := nodes.where("width > 1")).isEmpty():
        child = F.struct("node", "digest")
        runs = nodes.groupBy("tree", F.shiftright("node", FANOUT_BITS).alias("node"), "width").agg(F.array_sort(F.collect_list(child)).alias("run"))
        hexes = F.array_join(F.transform("run", lambda c: F.lower(F.hex(c["digest"]))), "")
        width = F.shiftright(F.col("width") + (1 << FANOUT_BITS) - 1, FANOUT_BITS)
        runs = runs.select("tree", F.lit(len(levels)).alias("level"), "node", width.alias("width"), hexes.alias("hexes"))
        nodes = materialize(runs.select("tree", "level", "node", "width", F.unhex(F.sha2("hexes", 256)).alias("digest"), F.unhex("hexes").alias("children")), "tree-level")
        levels.append(nodes)
    found = levels[0]
    for level in levels[1:]:
        found = found.unionByName(level)
    return found


def _tops(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """tree, height and digest of the root of each tree; a lone leaf is its own root, at height 0."""
    lone = leaves.where("width = 1").select("tree", F.lit(0).alias("height"), "digest")
    return lone.unionByName(nodes.where("width = 1").select("tree", F.col("level").alias("height"), "digest"))


def _up(node: str | Column) -> list[Column]:
    return [F.shiftright(node, FANOUT_BITS).alias("parent"), F.col(node).bitwiseAND((1 << FANOUT_BITS) - 1).cast("int").alias("place")]


def _climb(spark: SparkSession, runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Run the recursive query to its end, for any number of rows."""
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        return materialize(spark.sql(CLIMB, runs=runs, nodes=nodes), "climbed-runs")
    finally:
        spark.conf.set(limit, before)


def _without(children: Column, place: Column) -> tuple[Column, Column]:
    """The digests before and after a place among concatenated ones."""
    return F.substring(children, F.lit(1), place * 32), F.substring(children, place * 32 + 33, F.octet_length(children))


def _parent_digest(*digests: Column) -> Column:
    return F.unhex(F.sha2(F.lower(F.hex(F.concat(*digests))).cast("binary"), 256))


def verified_documents(documents: DataFrame, found_text: Column) -> DataFrame:
    """doc_id, leaf, subroot, root, proof_sha256, folded_root and verified of every document.

    ``found_text`` is the text as it is found when the proof is checked; the
    other columns are taken as unchanged. Rows come in the order of lang,
    doc_id and leaf, null first, so repeated rows are leaves of their own.
    Nulls, also in doc_id and lang, and empty texts have digests like any
    other value. A table of one row is its own root. An empty table gives no
    rows. Further columns are ignored.
    """
    spark = documents.sparkSession
    hashed = documents.select("doc_id", "lang", document_digest(F.col("text")).alias("digest"), document_digest(found_text).alias("found"))
    hashed = number_rows(materialize(hashed, "leaves"), ["lang", "doc_id", "digest", "found"], "leaf_number")
    trees = materialize(hashed.groupBy("lang").agg(F.min("leaf_number").alias("tree"), F.count("*").alias("width")), "trees")
    leaves = hashed.join(trees, hashed["lang"].eqNullSafe(trees["lang"])).select(
        "leaf_number", "doc_id", "digest", "found", "tree", "width", (F.col("leaf_number") - F.col("tree")).alias("node")
    )
    leaves = materialize(leaves, "tree-leaves")
    nodes = _levels(leaves)
    subroots = number_rows(_tops(leaves, nodes), ["tree"], "rank")
    languages = subroots.count()
    above = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("rank").alias("node"), "digest", F.lit(languages).cast("long").alias("width"))
    upper = _levels(above)
    root = _tops(above, upper).select(F.col("height").alias("upper_height"), F.col("digest").alias("root"))
    subroots = materialize(subroots.withColumnRenamed("digest", "subroot").join(trees.select("tree", "width"), "tree").crossJoin(F.broadcast(root)), "subroots")

    # The place of a language's root in the upper tree, and of every other node in its own.
    own = nodes.where("level > 1").join(subroots.select("tree", "height", "rank", "upper_height"), "tree")
    is_top, ends = F.col("level") == F.col("height"), F.col("upper_height") == 0
    number = F.when(~is_top, F.col("node")).when(~ends, F.col("rank"))
    own = own.withColumn("number", number).select("tree", "level", "node", "children", *_up("number"))
    in_block = own.where(F.col("level") <= BLOCK_LEVEL).withColumn("block", F.expr(f"shiftright(node, {FANOUT_BITS} * ({BLOCK_LEVEL} - level))"))
    last_block = F.shiftright(F.col("width") - 1, FANOUT_BITS * BLOCK_LEVEL)
    blocks = subroots.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), last_block)))
    ways = blocks.where(F.col("height") > BLOCK_LEVEL).withColumn("level", F.explode(F.sequence(F.lit(BLOCK_LEVEL + 1), "height")))
    ways = ways.select("tree", "block", "level", F.expr(f"shiftright(block, {FANOUT_BITS} * (level - {BLOCK_LEVEL}))").alias("node"))
    over_block = own.join(ways, ["tree", "level", "node"])
    ways = blocks.where("upper_height > 0").withColumn("upper", F.explode(F.sequence(F.lit(1), "upper_height")))
    ways = ways.select(F.col("tree").alias("below"), "block", "height", F.col("upper").alias("level"), F.expr(f"shiftright(rank, {FANOUT_BITS} * upper)").alias("node"))
    number = F.when(F.col("width") > 1, F.col("node"))
    over_tree = upper.withColumn("number", number).select("level", "node", "children", *_up("number")).join(ways, ["level", "node"])
    over_tree = over_tree.withColumn("level", F.col("level") + F.col("height")).withColumn("tree", F.col("below")).drop("below", "height")
    linked = materialize(in_block.unionByName(over_block).unionByName(over_tree), "linked-nodes")

    # Leaves under one parent, with that parent's place; a language's only leaf is a run of its own.
    member = F.struct("node", "doc_id", "digest", "found")
    runs = leaves.groupBy("tree", F.shiftright("node", FANOUT_BITS).alias("node")).agg(F.array_sort(F.collect_list(member)).alias("members"))
    runs = runs.join(subroots.select("tree", "height", "rank", "upper_height", "subroot", "root"), "tree")
    level = F.least("height", F.lit(1))
    number = F.when(F.col("height") > level, F.col("node")).when(~ends, F.col("rank"))
    children = F.unhex(F.array_join(F.transform("members", lambda m: F.hex(m["digest"])), ""))
    runs = runs.withColumns({"run": F.col("tree") + F.shiftleft("node", FANOUT_BITS), "level": level + 1, "number": number, "children": children})
    runs = materialize(runs.select("*", *_up("number")), "leaf-runs")

    def folded(member: Column, place: Column) -> Column:
        before, after = _without(F.col("children"), place)
        return F.when(F.col("height") == 0, member["found"]).otherwise(_parent_digest(before, member["found"], after))

    block = F.shiftright("node", FANOUT_BITS * (BLOCK_LEVEL - 1)).alias("block")
    climbed = _climb(spark, runs.select("run", F.transform("members", folded).alias("folded"), "tree", block, "level", "parent", "place"), linked)
    found = runs.select("run", "children", "members", "subroot", "root").join(climbed, "run")
    found = found.select("*", F.posexplode(F.arrays_zip("members", "folded")).alias("at", "own"))
    before, after = _without(F.col("children"), F.col("at"))
    return found.select(
        F.col("own.members.doc_id").alias("doc_id"), F.lower(F.hex("own.members.digest")).alias("leaf"),
        F.lower(F.hex("subroot")).alias("subroot"), F.lower(F.hex("root")).alias("root"),
        F.sha2(F.lower(F.hex(F.concat(before, after, "siblings"))).cast("binary"), 256).alias("proof_sha256"),
        F.lower(F.hex("own.folded")).alias("folded_root"), (F.col("own.folded") == F.col("root")).alias("verified"),
    )
