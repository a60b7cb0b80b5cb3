"""Reconstruct full conversations from a prefix trie.

A node is labeled with the smallest id among its conversations, so nodes with the same label form a contiguous path
segment, called a branch. The path from a conversation's last node to the root is a chain of branches. Pointer doubling
resolves all chains in O(log(longest chain)) joins without shuffling any text, which is fetched in one final join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from storyatlas.execution import materialize
from storyatlas.operators.lookup import Lookup

# Expand a chain into nodes. The first branch runs to the conversation's last turn, and each ancestor branch
# stops just above the top of the previous branch in the chain.
_NODES_ON_CHAIN = """flatten(transform(chain, (link, at) -> transform(
    sequence(link.top, coalesce(get(chain, at - 1).top - 1, n_turns)),
    depth -> named_struct('branch', link.branch, 'depth', depth))))"""


def restore_turns(nodes: DataFrame, endings: DataFrame) -> DataFrame:
    """Rebuild ``conv_id, turn, role, text`` rows from a trie's nodes (see ``with_texts``) and its ``endings``.

    Turns are renumbered from 0 in trie order, so duplicate and tied turns get distinct numbers. A null role or text
    is restored as an empty string, and text is never truncated. Empty conversations and empty tries produce no rows.
    Other columns are ignored. A prefix shared by many conversations does not cause join skew.
    """
    nodes = nodes.filter("depth > 0")
    members = endings.filter("depth > 0").selectExpr(
        "explode(ends) AS member", "conv_id AS last", "depth AS n_turns"
    )
    member_chains = Lookup.measured(_build_ancestor_chains(nodes)).join(
        members, branch="last"
    )
    path_nodes = member_chains.selectExpr("member", f"inline({_NODES_ON_CHAIN})")
    text_lookup = Lookup.measured(nodes.select("conv_id", "depth", "role", "text"))
    turns = text_lookup.join(path_nodes, conv_id="branch", depth="depth")
    return turns.selectExpr("member AS conv_id", "depth - 1 AS turn", "role", "text")


def _build_ancestor_chains(nodes: DataFrame) -> DataFrame:
    """Return each ``branch`` with its ``chain``: itself and its ancestor branches, each with its starting depth."""
    branch_starts = nodes.groupBy("conv_id").agg(
        F.min(struct("depth", "parent_conv_id")).alias("top")
    )
    chains = materialize(
        branch_starts.selectExpr(
            "conv_id AS branch",
            "array(named_struct('branch', conv_id, 'top', top.depth)) AS chain",
            "IF(top.depth > 1, top.parent_conv_id, NULL) AS above",
        )
    )
    while not (unresolved := chains.filter("above IS NOT NULL")).isEmpty():
        joined = Lookup.measured(chains.toDF("branch", "higher_chain", "higher")).join(
            unresolved, branch="above"
        )
        extended = joined.selectExpr("branch", "concat(chain, higher_chain)", "higher")
        chains = materialize(
            chains.filter("above IS NULL").union(extended).repartition("branch")
        )
    return chains.drop("above")
