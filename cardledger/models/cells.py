"""Partitioning of a vector space into roughly balanced cells, for use as a shuffle key."""

import io
from dataclasses import dataclass

import numpy as np

from cardledger.models.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class Cells:
    """A k-d tree along principal axes. Node ``n`` has the children ``2n`` and ``2n + 1``."""

    depth: int
    rotation: np.ndarray
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def from_sample(cls, sample: np.ndarray, depth: int) -> "Cells":
        """Build a tree by splitting each node at the median of its highest-variance axis."""
        _, rotation = np.linalg.eigh(sample.T @ sample)
        axes = np.zeros(2**depth, dtype=np.int64)
        thresholds = np.zeros(2**depth)
        points_by_node = {1: sample @ rotation}
        for node in range(1, 2**depth):
            points = points_by_node.pop(node)
            if len(points):
                axes[node] = points.var(axis=0).argmax()
                thresholds[node] = np.median(points[:, axes[node]])
            is_right = points[:, axes[node]] > thresholds[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[~is_right],
                points[is_right],
            )
        return cls(depth, rotation, axes, thresholds)

    @classmethod
    def unpack(cls, serialized: bytes) -> "Cells":
        """Deserialize a tree from the output of ``pack``."""
        rotation, axes, thresholds = np.load(io.BytesIO(serialized)).values()
        return cls(len(axes).bit_length() - 1, rotation, axes, thresholds)

    def pack(self) -> bytes:
        """Serialize the tree for storage in a binary column."""
        np.savez(buffer := io.BytesIO(), self.rotation, self.axes, self.cuts)
        return buffer.getvalue()

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the cell that contains each point."""
        points, rows = points @ self.rotation, np.arange(len(points))
        nodes = np.ones(len(points), dtype=np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes

    def within(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the cells within each point's radius, as parallel row index and cell id arrays."""
        points, rows = points @ self.rotation, np.arange(len(points))
        nodes = np.ones(len(points), dtype=np.int64)
        axis_sq_dists = np.zeros_like(points)
        for _ in range(self.depth):
            split_offsets = points[rows, self.axes[nodes]] - self.cuts[nodes]
            far_axis_sq_dists = axis_sq_dists.copy()
            far_axis_sq_dists[np.arange(len(rows)), self.axes[nodes]] = np.square(
                split_offsets
            )
            crosses_split = far_axis_sq_dists.sum(axis=1) <= squared_radii[rows]
            near_children = 2 * nodes + (split_offsets > 0)
            rows = np.concatenate([rows, rows[crosses_split]])
            nodes = np.concatenate([near_children, near_children[crosses_split] ^ 1])
            axis_sq_dists = np.concatenate(
                [axis_sq_dists, far_axis_sq_dists[crosses_split]]
            )
        return rows, nodes
