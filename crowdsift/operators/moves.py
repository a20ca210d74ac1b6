"""Moves of vertices between communities, made one after another within a block of vertices.

A vertex is drawn to communities through *places*: it listens to places with some weight, and each place holds
an amount of every community. On a shared-video graph the places are videos, which hold their audiences. On a
graph of pairs they are the neighbours, each holding its own community.
"""

from __future__ import annotations

import math
import sys

import pyarrow as pa
from pyspark import cloudpickle

# Functions of this module run inside Python tasks; ship them by value so the
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOVED = "node long, k double, c long, new_c long, q double, links long"


def move_block(vertices: pa.Table, places: pa.Table, pull: float, least: float, audiences: bool) -> pa.Table:
    """Move each vertex to the community that it gains most by, again and again until none gains more than ``least``.

    ``vertices`` has ``node``, its degree ``k``, its community ``c`` with that one's ``total`` degree, and the places
    ``at`` that it listens to with weights ``w``. A vertex without a community joins one of those placed before it, or
    stays alone. ``places`` has the amount ``p_n`` of each community ``p_c`` at each place ``p_at``, and its total ``p_total``. If
    ``audiences``, a vertex is held by the places that it listens to, else by the place of its own name.

    Gains are in units of weight: what a vertex has in common with a community, less ``pull`` times both degrees.
    ``q`` is a vertex's share of that before any move, and ``links`` the number of its places.
    """
    vertices = vertices.sort_by("node")
    nodes, degrees, before, totals = (vertices[x].to_pylist() for x in ("node", "k", "c", "total"))
    links = [list(zip(at, w)) for at, w in zip(vertices["at"].to_pylist(), vertices["w"].to_pylist())]
    total = dict(zip(before, totals))
    held: dict[int, dict[int, float]] = {at: {} for one in links for at, _ in one}
    for at, c, n, whole in zip(*(places[f"p_{x}"].to_pylist() for x in ("at", "c", "n", "total"))):
        held[at][c] = n
        total[c] = whole
    itself = [sum(w * w for _, w in one) if audiences else 0.0 for one in links]
    q = [
        0.0 if c is None else sum(w * held[at].get(c, 0.0) for at, w in one) - own - pull * k * total[c]
        for c, k, one, own in zip(before, degrees, links, itself)
    ]
    now, moved = list(before), True
    while moved:
        moved = False
        for i, node in enumerate(nodes):
            near: dict[int, float] = {}
            for at, w in links[i]:
                for c, n in held[at].items():
                    near[c] = near.get(c, 0.0) + w * n
            c, k, cost = now[i], degrees[i], pull * degrees[i]
            stays = -math.inf if c is None else near.pop(c, 0.0) - itself[i] - cost * (total[c] - k)
            gain, minus = max(((n - cost * total[x], -x) for x, n in near.items()), default=(0.0, 0))
            if gain <= 0.0:  # better alone, in a community that nobody has
                gain, minus = 0.0, node
                while total.get(-minus, 0.0) > 0.0:
                    minus += 1 << 32
            if gain <= stays + least:
                continue
            now[i], moved = -minus, True
            total[-minus] = total.get(-minus, 0.0) + k
            if c is not None:
                total[c] -= k
            for at, w in links[i] if audiences else [(node, 1.0)]:
                here = held.get(at)
                if here is None:  # nobody in this block listens
                    continue
                here[-minus] = here.get(-minus, 0.0) + w
                if c is not None:
                    here[c] -= w
                    if here[c] <= 0.0:
                        del here[c]
    return pa.table([pa.array(x, t) for x, t in (
        (nodes, pa.int64()), (degrees, pa.float64()), (before, pa.int64()), (now, pa.int64()), (q, pa.float64()),
        ([len(x) for x in links], pa.int64()),
    )], names=["node", "k", "c", "new_c", "q", "links"])
