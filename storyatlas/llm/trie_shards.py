"""Per-task prefix trie operations: assign paths to shards and build the nodes of one sorted shard.

A path is the concatenation of a conversation's turn digests. Once sorted, the members of a node are adjacent, and a
path's contribution to each node's statistics depends only on the previous path. The last path of a shard is its
splitter, which is also available to the next shard, so every statistic is additive, even across shards.
"""

import bisect
import os
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from storyatlas.execution import register_pickle_by_value
from storyatlas.llm.batches import (
    to_binary_array,
    to_list_array,
    flatten_binary_array,
    flatten_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

register_pickle_by_value(__name__)

STEP_BYTES = 16
SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens", "n_ends")
# Statistics for the subtree below a path's last turn, used when the path is one band of a longer conversation.
DESCENDANT_COLUMNS = ("children_below", "leaves_below", "saved_below")
PART_COLUMNS = (
    f"conv_id bigint, depth bigint, step binary, parent_conv_id bigint, {' bigint, '.join(SUM_COLUMNS)} bigint, "
    "ends array<bigint>, band bigint, joint bigint, parent_joint bigint"
)

Splitter = tuple[bytes, int]


@dataclass(frozen=True)
class Skeleton:
    """Trie of the shard splitters. Only its nodes, called joints, can have members in multiple shards.

    Attributes:
        splitters: the path and id of the last conversation in every shard except the final one. The id acts
            as a tiebreaker, so any number of identical conversations can be spread across shards.
        joints: the node ids along each splitter's path, starting at the root.
    """

    splitters: list[Splitter]
    joints: list[np.ndarray]

    @classmethod
    def of(cls, splitters: Iterable[Splitter]) -> "Skeleton":
        """Build the trie from splitters given in any order."""
        splitters, joints = sorted(splitters), []
        prev_path = b""
        node_ids = np.zeros(1, np.int64)
        next_id = 1
        for path, _ in splitters:
            if path != prev_path:
                prefix_len = len(os.path.commonprefix([prev_path, path])) // STEP_BYTES
                new_ids = np.arange(
                    next_id, next_id + len(path) // STEP_BYTES - prefix_len
                )
                prev_path = path
                node_ids = np.concatenate([node_ids[: prefix_len + 1], new_ids])
                next_id = next_id + len(new_ids)
            joints.append(node_ids)
        return cls(splitters, joints)

    def shards_of(self, paths: pa.Array, ids: pa.Array) -> pa.Array:
        """Return the shard index of each conversation."""
        sort_keys = zip(paths.to_pylist(), ids.to_pylist())
        return pa.array(
            [bisect.bisect_left(self.splitters, key) for key in sort_keys], pa.int32()
        )

    def nodes_of(self, shard: int, rows: pa.Table) -> pa.Table:
        """Build the trie nodes for the bands in a shard. Joints hold partial aggregates; all other nodes are final.

        Each (conversation, depth) pair is a cell, and a node is a run of consecutive cells at the same depth.
        """
        rows = rows.sort_by([("path", "ascending"), ("conv_id", "ascending")])
        ids, (sizes, lengths) = rows["conv_id"].to_numpy(), flatten_list_array(
            rows["sizes"]
        )
        steps = flatten_binary_array(rows["path"].combine_chunks())[0].reshape(
            -1, STEP_BYTES
        )
        prefix_lens, diverges = _compare_with_previous_path(
            steps, lengths, self.splitters[shard - 1][0] if shard else None
        )

        offsets = lengths_to_offsets(lengths + 1)
        row = lengths_to_parent_indices(lengths + 1)
        depth = np.arange(len(row)) - offsets[row]
        in_prefix = depth <= prefix_lens[row]
        is_path_end = depth == lengths[row]
        cumulative_saved = lengths_to_offsets(
            np.insert(sizes, lengths_to_offsets(lengths)[:-1], 0) * in_prefix
        )
        children_below, leaves_below, saved_below = (
            rows[name].to_numpy()[row] for name in DESCENDANT_COLUMNS
        )
        is_conv_end = is_path_end & ~rows["goes_on"].to_numpy()[row]
        cell_stats = {
            "n_convs": np.ones_like(row),
            "n_children": np.where(
                is_path_end, children_below, depth >= prefix_lens[row]
            ),
            "n_leaves": (~in_prefix | diverges[row]) + leaves_below,
            "saved_tokens": cumulative_saved[offsets[row + 1]]
            - cumulative_saved[:-1]
            + saved_below,
            "n_ends": is_conv_end,
        }

        by_depth = np.argsort(depth, kind="stable")
        is_node_start = (~in_prefix | (row == 0))[by_depth]
        starts = np.flatnonzero(is_node_start)
        node = np.empty_like(row)
        node[by_depth] = np.cumsum(is_node_start) - 1
        sums = {
            name: np.add.reduceat(cell_stats[name][by_depth], starts, dtype=np.int64)
            for name in SUM_COLUMNS
        }
        min_conv_ids = np.minimum.reduceat(ids[row[by_depth]], starts)
        joint = np.full(len(starts), -1)
        if shard:
            joint[node[: prefix_lens[0] + 1]] = self.joints[shard - 1][
                : prefix_lens[0] + 1
            ]
        if shard < len(self.splitters):
            joint[node[offsets[-2] :]] = self.joints[shard]

        first_cell = by_depth[starts]
        is_root = depth[first_cell] == 0
        parent = node[first_cell - 1]
        last_steps = steps[(first_cell - row[first_cell] - 1)[~is_root]]
        return pa.table(
            {
                "conv_id": min_conv_ids,
                "depth": depth[first_cell],
                "step": to_binary_array(
                    last_steps.ravel(), lengths_to_offsets(~is_root * STEP_BYTES)
                ),
                "parent_conv_id": pa.array(min_conv_ids[parent], mask=is_root),
                **sums,
                "ends": to_list_array(
                    ids[row[by_depth[is_conv_end[by_depth]]]],
                    lengths_to_offsets(sums["n_ends"]),
                ),
                "band": rows["band"].to_numpy()[row[first_cell]] * ~is_root,
                "joint": pa.array(joint, mask=joint < 0),
                "parent_joint": pa.array(
                    joint[parent], mask=is_root | (joint[parent] < 0)
                ),
            }
        )


def _compare_with_previous_path(
    steps: np.ndarray, lengths: np.ndarray, prev_path: bytes | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each path's common prefix length with the previous path, and whether it diverges before that path ends.

    Lengths are in turns. The first path is compared with ``prev_path``. If that is ``None``, its prefix length is -1,
    meaning that not even the root is shared.
    """
    prev_steps = np.frombuffer(prev_path or b"", np.uint8).reshape(-1, STEP_BYTES)
    digests = np.concatenate([prev_steps, steps]).view(np.uint64)
    prev_lengths = np.append(len(prev_steps), lengths[:-1])
    starts = lengths_to_offsets(prev_lengths)
    prefix_lens = np.minimum(prev_lengths, lengths)
    path_idx = lengths_to_parent_indices(prefix_lens)
    step_idx = concat_ranges(starts[:-1], prefix_lens)
    differs = (digests[step_idx] != digests[step_idx + prev_lengths[path_idx]]).any(
        axis=1
    )
    np.minimum.at(
        prefix_lens, path_idx[differs], (step_idx - starts[path_idx])[differs]
    )
    if prev_path is None:
        prefix_lens[0] = -1
    return prefix_lens, prefix_lens < prev_lengths
