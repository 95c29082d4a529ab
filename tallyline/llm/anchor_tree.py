"""Metric trees over points, built from the middle outwards, that assign all points to their nearest entries.

A set of points is first dealt to about as many anchors as the square root of its size.
The anchors' balls are joined upwards, always the two that fit in the smallest ball, and
each anchor's own points are divided downwards in the same way. Every ball keeps the number
and the sum of its points. Entries that can't be nearest to any point of a ball are left out
for all balls inside it; a ball with one entry left belongs to it as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Points of a ball that is not divided further.
LEAF_POINTS = 256
#: Differences of distances below this share are left to the exact comparison of points.
SLACK = 1e-9
#: Whole numbers up to here are exact in floating point.
EXACT = 2**53


def _deal(points: np.ndarray) -> list[np.ndarray]:
    """Deal points to anchors: each new anchor is the point farthest from its own, and takes what lies nearer to it."""
    owner = np.zeros(len(points), np.int64)
    away = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
    anchors = [0]
    while len(anchors) ** 2 < len(points) and away.max() > 0:
        new = int(away.argmax())
        apart = np.sqrt(((points[anchors] - points[new]) ** 2).sum(axis=1))
        # By the triangle inequality, a point within half the anchors' distance stays.
        unsure = np.flatnonzero(away > apart[owner] / 2)
        nearer = np.sqrt(((points[unsure] - points[new]) ** 2).sum(axis=1))
        moves = nearer < away[unsure]
        owner[unsure[moves]], away[unsure[moves]] = len(anchors), nearer[moves]
        anchors.append(new)
    groups = np.split(np.argsort(owner, kind="stable"), np.cumsum(np.bincount(owner, minlength=len(anchors)))[:-1])
    return [g for g in groups if len(g)]


@dataclass
class _Ball:
    members: np.ndarray
    center: np.ndarray
    radius: float
    inside: tuple[_Ball, ...] = ()


def _ball(points: np.ndarray, members: np.ndarray, inside: tuple[_Ball, ...] = ()) -> _Ball:
    own = points[members]
    center = own.mean(axis=0)
    return _Ball(members, center, float(np.sqrt(((own - center) ** 2).sum(axis=1).max())), inside)


def _grow(points: np.ndarray, members: np.ndarray) -> _Ball:
    groups = _deal(points[members]) if len(members) > LEAF_POINTS else []
    if len(groups) < 2:
        return _ball(points, members)
    balls = [_grow(points, members[g]) for g in groups]
    centers, radii = np.array([b.center for b in balls]), np.array([b.radius for b in balls])

    def joint(i: int) -> np.ndarray:
        """Radius of the smallest ball around ball i and each other one."""
        apart = np.sqrt(((centers - centers[i]) ** 2).sum(axis=1))
        around = np.maximum(np.maximum(radii, radii[i]), (apart + radii + radii[i]) / 2)
        around[i] = np.inf
        return around

    around = np.array([joint(i) for i in range(len(balls))])
    for _ in range(len(balls) - 1):
        i, j = divmod(int(around.argmin()), len(balls))
        balls[i] = _ball(points, np.concatenate([balls[i].members, balls[j].members]), (balls[i], balls[j]))
        centers[i], radii[i], radii[j] = balls[i].center, balls[i].radius, np.inf
        around[i] = around[:, i] = joint(i)
        around[j] = around[:, j] = np.inf
    return balls[i]


class AnchorTree:
    """All balls of one tree, outer ones first. `order` lists the points so that each ball's lie together."""

    def __init__(self, points: np.ndarray):
        root = _grow(points.astype(float), np.arange(len(points)))
        self.order = root.members
        largest = int(np.abs(points).max())
        self.points = points[self.order].astype(np.min_scalar_type(-largest - 1))
        balls, starts, self.inside = [root], [0], []
        for ball, start in zip(balls, starts):  # both lists grow while they are read
            self.inside.append(range(len(balls), len(balls) + len(ball.inside)))
            for part in ball.inside:
                balls.append(part)
                starts.append(start)
                start += len(part.members)
        self.starts, self.ends = np.array(starts), np.array(starts) + [len(b.members) for b in balls]
        self.centers, self.radii = np.array([b.center for b in balls]), np.array([b.radius for b in balls])
        self.sums = np.array([points[b.members].sum(axis=0) for b in balls])

    def owned(self, entries: np.ndarray) -> Iterator[tuple[int, int, np.ndarray | int, np.ndarray | None]]:
        """Stretches (start, end, nearest entry, their sum) of the points in order, ties to the first entry.

        A ball that belongs to one entry comes with that entry and its kept sum. The points of
        other stretches are compared one by one: the entry is an array then, the sum None.
        """
        largest = max(int(np.abs(self.points).max()), int(np.abs(entries).max()))
        kind = float if 4 * entries.shape[1] * largest**2 < EXACT else np.int64
        points, exact, near = self.points.astype(kind), entries.astype(kind), entries.astype(float)
        norms = (exact**2).sum(axis=1)
        flat = (near**2).sum(axis=1)
        gaps = np.sqrt(np.maximum(flat[:, None] + flat - 2 * near @ near.T, 0)) * (1 + SLACK) + SLACK * np.sqrt(flat.max() + 1)
        waiting = [(0, np.sort(np.unique(entries, axis=0, return_index=True)[1]))]  # of equal entries only the first can win
        while waiting:
            ball, left = waiting.pop()
            start, end = self.starts[ball], self.ends[ball]
            if len(left) > 1:
                away = ((near[left] - self.centers[ball]) ** 2).sum(axis=1)
                best = away.argmin()
                # An entry is out if the ball lies wholly on the nearer side of the plane between both.
                left = left[away - away[best] <= 2 * self.radii[ball] * gaps[left[best], left] + SLACK * (away + away[best] + 1)]
            if len(left) == 1:
                yield start, end, int(left[0]), self.sums[ball]
            elif self.inside[ball]:
                waiting += [(part, left) for part in self.inside[ball]]
            else:
                yield start, end, left[(norms[left] - 2 * (points[start:end] @ exact[left].T)).argmin(axis=1)], None

    def totals(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each entry, the number and the sum of the points nearest to it."""
        counts, sums = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
        single = np.full(len(self.points), -1)  # entries of the points that were compared one by one
        for start, end, entry, total in self.owned(entries):
            if total is None:
                single[start:end] = entry
            else:
                counts[entry] += end - start
                sums[entry] += total
        order = np.argsort(single, kind="stable")[np.count_nonzero(single < 0) :]
        if len(order):
            used, first = np.unique(single[order], return_index=True)
            counts[used] += np.diff([*first, len(order)])
            sums[used] += np.add.reduceat(self.points[order].astype(np.int64), first)
        return counts, sums

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point and its squared distance, in the points' original order."""
        found = np.zeros(len(self.points), np.int64)
        for start, end, entry, _ in self.owned(entries):
            found[start:end] = entry
        errors = ((self.points.astype(np.int64) - entries[found]) ** 2).sum(axis=1)
        out = np.empty((2, len(found)), np.int64)
        out[:, self.order] = found, errors
        return out[0], out[1]
