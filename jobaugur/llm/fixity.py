"""Audit two replicas of a web archive with Merkle trees.

Each replica is hashed where it is stored, into one tree per file. A leaf covers the records that start in one range of
byte offsets, and each parent covers the consecutive ranges of its children. The audit compares the roots and descends
only into nodes that differ, so shuffle volume scales with the amount of corruption rather than the archive size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobaugur.errors import IncompleteOutputError, SettingsError
from jobaugur.llm.storage import require_empty_folder
from jobaugur.llm.warc import RECORD_COLUMNS, hash_records
from jobaugur.operators.joins import SkewAwareLookup
from jobaugur.sources.files import StoragePath

_NODE_COLUMNS = "file string, node long, sha256 string"
_NODE_KEY = ["file", "node"]


@dataclass(frozen=True)
class TreeShape:
    """Merkle tree layout: ``range_bytes`` per leaf, ``fanout`` children per node, and the root at level ``height``.

    The root's fanout is unbounded, so a tree fits a file of any size. With the defaults, a one-gigabyte file has
    4,096 leaves, 64 internal nodes and a root.
    """

    range_bytes: int = 256 << 10
    fanout: int = 64
    height: int = 2

    def __post_init__(self) -> None:
        if self.range_bytes < 1 or self.fanout < 2 or self.height < 1:
            raise SettingsError(
                f"a tree needs a positive range and height, and a fanout of at least 2: {self}"
            )

    def node_at(self, level: int) -> Column:
        """Return the parent node id at ``level`` for a row of the level below. Records are the children of level 0."""
        if level == 0:
            return F.expr(f"offset div {self.range_bytes}")
        return (
            F.lit(0).cast("long")
            if level == self.height
            else F.expr(f"node div {self.fanout}")
        )


DEFAULT_SHAPE = TreeShape()


class FixityTrees:
    """The stored Merkle trees of one replica, small enough to copy to the other replica's location for comparison."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        if not (shape := (StoragePath(spark, folder) / "shape.json").read_json()):
            raise IncompleteOutputError(f"{folder} holds no finished fixity trees")
        self._spark = spark
        self._folder = folder
        self.shape = TreeShape(**shape)

    def records(self) -> DataFrame:
        """Read the stored output of :func:`jobaugur.llm.warc.hash_records`."""
        return self._spark.read.schema(RECORD_COLUMNS).parquet(
            f"{self._folder}/records"
        )

    def nodes(self, level: int) -> DataFrame:
        """Read ``file``, ``node`` and ``sha256`` for one tree level. Leaves are level 0."""
        return self._spark.read.schema(_NODE_COLUMNS).parquet(
            f"{self._folder}/level-{level}"
        )

    def roots(self) -> DataFrame:
        """Read each file's root node. Two files have the same root if and only if they are byte-identical."""
        return self.nodes(self.shape.height)


def build_trees(
    spark: SparkSession, archive: str, folder: str, shape: TreeShape = DEFAULT_SHAPE
) -> FixityTrees:
    """Read the WARC files under ``archive`` once and write their trees to ``folder``, which must be new or empty."""
    require_empty_folder(spark, folder)
    hash_records(spark, archive).write.parquet(f"{folder}/records")
    children = spark.read.schema(RECORD_COLUMNS).parquet(f"{folder}/records")
    sort_col = "offset"
    for level in range(shape.height + 1):
        ordered = F.sort_array(
            F.collect_list(F.struct(F.col(sort_col).alias("place"), "sha256"))
        )
        serialized = F.array_join(
            F.transform(
                ordered, lambda child: F.concat_ws(":", child.place, child.sha256)
            ),
            ",",
        )
        digest = F.sha2(F.concat(F.lit(f"level {level}:"), serialized), 256)
        nodes = children.groupBy("file", shape.node_at(level).alias("parent")).agg(
            digest.alias("sha256")
        )
        nodes.withColumnRenamed("parent", "node").write.parquet(
            path := f"{folder}/level-{level}"
        )
        children = spark.read.schema(_NODE_COLUMNS).parquet(path)
        sort_col = "node"
    (StoragePath(spark, folder) / "shape.json").write_json(vars(shape))
    return FixityTrees(spark, folder)


def mismatching_nodes(
    primary: FixityTrees, replica: FixityTrees
) -> list[SkewAwareLookup]:
    """Return the (``file``, ``node``) keys that differ or exist on only one side, per level from the leaves up."""
    if primary.shape != replica.shape:
        raise SettingsError(
            f"trees of different shapes cannot be compared: {primary.shape} and {replica.shape}"
        )
    diffs: list[SkewAwareLookup] = []
    for level in range(primary.shape.height, -1, -1):
        left, right = primary.nodes(level), replica.nodes(level)
        if diffs:
            left, right = (
                _filter_children(diffs[-1], nodes, primary.shape.node_at(level + 1))
                for nodes in (left, right)
            )
        joined = left.join(
            right.withColumnRenamed("sha256", "other"), _NODE_KEY, "full"
        )
        diffs.append(
            SkewAwareLookup(
                joined.filter(~F.col("sha256").eqNullSafe(F.col("other"))).select(
                    _NODE_KEY
                ),
                _NODE_KEY,
            )
        )
    return diffs[::-1]


def audit_replicas(primary: FixityTrees, replica: FixityTrees) -> DataFrame:
    """Return one row per record that differs between the primary and the replica, or no rows if they are identical.

    Records are joined on file and id, using the offset when the id is null. Duplicate ids are paired in offset order.
    ``finding`` is ``altered``, ``missing`` from the replica, ``unexpected`` in it, or intact but ``moved`` by earlier
    corruption. The other columns are ``file``, ``record_id``, ``uri``, and each side's ``offset``, ``length``,
    ``sha256`` and ``is_readable``, null on a side that lacks the record. An empty or absent file has no records.
    """
    leaves = mismatching_nodes(primary, replica)[0]
    left, right = (
        _filter_children(leaves, trees.records(), primary.shape.node_at(0))
        for trees in (primary, replica)
    )
    joined = _unmatched_records(left, right, "primary").join(
        _unmatched_records(right, left, "replica"),
        ["file", "identity", "occurrence"],
        "full",
    )
    finding = (
        F.when(F.col("replica").isNull(), "missing")
        .when(F.col("primary").isNull(), "unexpected")
        .when(F.col("primary.sha256") == F.col("replica.sha256"), "moved")
        .otherwise("altered")
    )
    return joined.select(
        "file",
        finding.alias("finding"),
        *[
            F.coalesce(f"primary.{name}", f"replica.{name}").alias(name)
            for name in ("record_id", "uri")
        ],
        *[
            F.col(f"{side}.{name}").alias(f"{side}_{name}")
            for side in ("primary", "replica")
            for name in ("offset", "length", "sha256", "is_readable")
        ],
    )


def _filter_children(
    parents: SkewAwareLookup, children: DataFrame, parent: Column
) -> DataFrame:
    return parents.matching(
        children.select("file", parent.alias("node"), F.struct("*").alias("row"))
    ).select("row.*")


def _unmatched_records(
    records: DataFrame, other_records: DataFrame, side: str
) -> DataFrame:
    """Return the records with no match on file, offset and hash, as a struct named ``side`` plus their join keys."""
    record_key = F.coalesce("record_id", F.col("offset").cast("string"))
    occurrence = F.row_number().over(
        Window.partitionBy("file", record_key).orderBy("offset")
    )
    unmatched = records.join(other_records, ["file", "offset", "sha256"], "left_anti")
    join_keys = record_key.alias("identity"), occurrence.alias("occurrence")
    return unmatched.select("file", *join_keys, F.struct("*").alias(side))
