"""Stable sharding over a weighted hash tree of regions, racks and shards, using only DataFrame functions.

Documents are routed down the tree by weighted rendezvous hashing. At each level, every child is scored as
``ln(u) / weight``, where ``u`` is derived from a hash of the document ID and the child's name. Taking the
highest score selects a child in proportion to its weight (Weil et al., 2006). Scores are independent of
siblings, so a weight change only moves documents into or out of the subtrees whose weight changed.

The tree may contain vacant locations. A document routed to one is retried with new hashes. Filling a vacant
location changes no weights, so the only documents that move are those assigned to the new shard.
"""

from __future__ import annotations

import itertools
import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    from_json,
    lit,
    ln,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from tripwright.functions.expressions import with_columns_evaluated_once
from tripwright.llm.frames import with_group_row_number, unpack_struct_columns

_SHARD_ADDRESS_SCHEMA = "struct<region: string, rack: string, shard: int>"
_NODES_SCHEMA_TEMPLATE = "array<struct<name: string, weight: double, below: {}>>"
_LEVELS = ("region", "rack", "bay")


@dataclass(frozen=True)
class ShardLocation:
    """A rack bay with its placement weight and shard ID. ``shard`` is None if the bay is vacant."""

    region: str
    rack: str
    bay: str
    shard: int | None
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """The shard topology. The weight of a rack or region is the sum over its locations, including vacant ones."""

    places: tuple[ShardLocation, ...]

    def __post_init__(self) -> None:
        if not self.filled or len({location.shard for location in self.filled}) < len(
            self.filled
        ):
            raise ValueError(
                "a tree needs at least one shard, and each shard has one place"
            )
        if len(
            {(location.region, location.rack, location.bay) for location in self.places}
        ) < len(self.places):
            raise ValueError("two places have the same region, rack and bay")
        if not all(location.weight > 0 for location in self.places):
            raise ValueError("weights must be positive")

    @classmethod
    def regular(
        cls, n_shards: int, regions: int = 4, racks: int = 4, bays: int = 4
    ) -> ShardTree:
        """Build a tree of equally weighted shards, numbered from 0 and placed round-robin across regions and racks."""
        if n_shards > regions * racks * bays:
            raise ValueError(
                f"{n_shards} shards do not fit into {regions * racks * bays} places"
            )
        layout = enumerate(itertools.product(range(bays), range(racks), range(regions)))
        return cls(
            tuple(
                ShardLocation(
                    f"region{region}",
                    f"rack{rack}",
                    f"bay{bay}",
                    shard_id if shard_id < n_shards else None,
                )
                for shard_id, (bay, rack, region) in layout
            )
        )

    @property
    def filled(self) -> list[ShardLocation]:
        """The locations that have a shard assigned."""
        return [location for location in self.places if location.shard is not None]

    def locate(self, key: Column) -> Column:
        """Return the ``region``, ``rack`` and ``shard`` for a key as a struct. Null is routed like any other key."""
        schema = _NODES_SCHEMA_TEMPLATE.format(
            _NODES_SCHEMA_TEMPLATE.format(
                _NODES_SCHEMA_TEMPLATE.format(_SHARD_ADDRESS_SCHEMA)
            )
        )
        regions = from_json(lit(json.dumps(_build_subtrees(self.places, ()))), schema)

        def select_leaf(attempt: Column) -> Column:
            def score_node(node: Column) -> Column:
                uniform = (
                    shiftrightunsigned(xxhash64(key, attempt, node["name"]), 11) + 1
                ) / 2.0**53
                return struct(
                    (ln(uniform) / node["weight"]).alias("draw"),
                    node["below"].alias("below"),
                )

            subtree = regions
            for _ in _LEVELS:
                subtree = array_max(transform(subtree, score_node))["below"]
            return subtree

        return aggregate(
            sequence(lit(1), lit(self._attempts())),
            lit(None).cast(_SHARD_ADDRESS_SCHEMA),
            lambda address, attempt: coalesce(address, select_leaf(attempt)),
            lambda address: coalesce(
                address,
                from_json(
                    lit(json.dumps(_get_shard_address(self.filled[0]))),
                    _SHARD_ADDRESS_SCHEMA,
                ),
            ),
        )

    def _attempts(self) -> int:
        """Return the maximum number of placement attempts.

        With this limit, at most one key in 2**64 hits only vacant locations and falls back to the first shard.
        """
        vacant_weight = sum(
            location.weight for location in self.places if location.shard is None
        )
        return (
            math.ceil(
                -64
                / math.log2(
                    vacant_weight / sum(location.weight for location in self.places)
                )
            )
            if vacant_weight
            else 1
        )


def _get_shard_address(location: ShardLocation) -> dict | None:
    return (
        None
        if location.shard is None
        else {"region": location.region, "rack": location.rack, "shard": location.shard}
    )


def _build_subtrees(
    locations: Sequence[ShardLocation], path: tuple[str, ...]
) -> list[dict] | dict | None:
    """Recursively build the children of the node at ``path``, or return its shard address if it is a leaf."""
    if len(path) == len(_LEVELS):
        return _get_shard_address(locations[0])
    children: dict[tuple[str, ...], list[ShardLocation]] = {}
    for location in locations:
        children.setdefault((*path, getattr(location, _LEVELS[len(path)])), []).append(
            location
        )
    return [
        {
            "name": "/".join(child_path),
            "weight": sum(leaf.weight for leaf in leaves),
            "below": _build_subtrees(leaves, child_path),
        }
        for child_path, leaves in children.items()
    ]


def assign_shards(docs_df: DataFrame, tree: ShardTree) -> DataFrame:
    """Add each document's ``region``, ``rack``, ``shard`` and ``slot`` (its zero-based row number in the shard).

    Placement depends only on ``doc_id`` and the tree, so texts may be null, very large or identical, and a
    dominant source causes no skew. Slots are ordered by a hash of the ID, which gives each shard a reproducible
    random order. Rows with the same ID, or a null ID, share a shard and get consecutive slots ordered by content
    hash. Existing columns with the output names are overwritten, and empty input produces empty output.
    """
    doc_id = col("doc_id").cast("bigint")
    keyed_df = docs_df.select(
        struct("*").alias("row"),
        doc_id.alias("key"),
        xxhash64(lit("slot"), doc_id).alias("turn"),
        xxhash64(struct("*").cast("string")).alias("content"),
    )
    sharded_df = with_columns_evaluated_once(
        keyed_df, place=tree.locate(col("key"))
    ).select("row", "turn", "content", "place.*")
    numbered_df = with_group_row_number(
        sharded_df, "shard", len(tree.filled), ["turn", "content"], "slot"
    )
    return unpack_struct_columns(numbered_df, "row", "region", "rack", "shard", "slot")


def write_shards(docs_df: DataFrame, tree: ShardTree, path: str) -> None:
    """Write the documents as Parquet to a new directory, partitioned as ``region=/rack=/shard=``.

    A large shard is written by multiple tasks; each file is sorted by ``slot``.
    """
    partition_cols = ["region", "rack", "shard"]
    sharded_df = (
        assign_shards(docs_df, tree)
        .hint("rebalance", "shard")
        .sortWithinPartitions(*partition_cols, "slot")
    )
    sharded_df.write.partitionBy(*partition_cols).parquet(path)
