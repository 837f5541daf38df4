"""Per-task logic for the Louvain local moving phase, run on one block of nodes and their edges.

Node `n` belongs to block `n % n_blocks`. Edges are symmetric, so each block knows which of its nodes every other
block depends on. Sender and receiver order those nodes identically, so messages contain only communities and volumes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from siteatlas.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Modularity changes below this threshold are treated as rounding error.
TOLERANCE = 1e-12

Arrays = dict[str, np.ndarray]


@dataclass(frozen=True)
class Pace:
    """Move schedule: the sweep number, the `share` of nodes allowed to move, and modularity before the last sweep."""

    sweep: int = 0
    share: float = 1.0
    modularity: float = float("-inf")

    def after(self, modularity: float, n_improvable: int) -> "Pace":
        """Return the schedule for the next sweep.

        Individually beneficial moves can conflict, so fewer nodes may move if modularity has not improved.
        """
        has_improved = modularity > self.modularity + TOLERANCE
        move_fraction = (
            min(self.share * 1.5, 1.0)
            if has_improved
            else max(self.share / 2, 0.5 / n_improvable)
        )
        return Pace(self.sweep + 1, move_fraction, modularity)


def pack_block(edges: pa.Table, members: pa.Table, n_blocks: int) -> pa.Table:
    """Serialize a block to one row: its `block` ID, `edges`, and `routes` (the nodes each other block depends on)."""
    block, routes = _index(edges, members, n_blocks)
    return pa.table(
        {
            "block": members["block"][:1],
            "edges": [_serialize_arrays(block)],
            "routes": [_serialize_arrays(routes)],
        }
    )


def send_offers(packed: pa.Table, members: pa.Table) -> pa.Table:
    """Build one message for each `block` that has neighbours in this `sender` block.

    The `offers` column holds those neighbours' communities and volumes.
    """
    routes, members = _deserialize_arrays(packed["routes"][0]), members.sort_by("node")
    state = {name: members[name].to_numpy() for name in ("community", "volume")}
    block_indices = np.split(routes["place"], routes["start"][1:])
    offers = [
        _serialize_arrays({name: values[idx] for name, values in state.items()})
        for idx in block_indices
    ]
    return pa.table(
        {
            "block": routes["block"],
            "sender": pa.repeat(packed["block"][0], len(offers)),
            "offers": offers,
        }
    )


def move_block(
    packed: pa.Table, messages: pa.Table, total_weight: float, schedule: Pace
) -> pa.Table:
    """Run one sweep on a block and return each `node` with its `degree` and next `community`.

    `own_pull` is the gain from staying in the current community; `had_better` flags nodes with an improving move.
    """
    offers = [
        _deserialize_arrays(message) for message in messages.sort_by("sender")["offers"]
    ]
    communities, volumes = (
        np.concatenate([offer[name] for offer in offers])
        for name in ("community", "volume")
    )
    return pa.table(
        _move_nodes(
            _deserialize_arrays(packed["edges"][0]),
            communities,
            volumes,
            total_weight,
            schedule,
        )
    )


def settle_block(edges: pa.Table, members: pa.Table, total_weight: float) -> pa.Table:
    """Run a single-block graph to convergence. Return each `node`, its `community` and the number of `sweeps`."""
    block, _ = _index(edges, members, 1)
    communities = np.arange(len(block["node"]))
    schedule = Pace()
    while True:
        moved = _move_nodes(
            block,
            communities,
            np.bincount(communities, block["degree"])[communities],
            total_weight,
            schedule,
        )
        if not moved["had_better"].any():
            sweeps = np.full(len(communities), schedule.sweep)
            return pa.table(
                {
                    "node": block["node"],
                    "community": block["node"][communities],
                    "sweeps": sweeps,
                }
            )
        communities = moved["community"]
        schedule = schedule.after(
            moved["own_pull"].sum() / total_weight, moved["had_better"].sum()
        )


def _index(edges: pa.Table, members: pa.Table, n_blocks: int) -> tuple[Arrays, Arrays]:
    """Build a block's arrays and routing table. `src` indexes local nodes; `dst` indexes the received node states."""
    members = members.sort_by("node")
    block = {name: members[name].to_numpy() for name in ("node", "degree", "seed")}
    nodes = block["node"]
    # Add zero-weight self-loops so that a node's current community is always a candidate.
    src, dst = (
        np.concatenate([nodes, edges[col].to_numpy()]) for col in ("src", "dst")
    )
    weight = np.concatenate([np.zeros(len(nodes)), edges["weight"].to_numpy()])
    src = np.searchsorted(nodes, src)
    peers = dst % n_blocks
    _, dst = np.unique(peers * (dst.max() + 1) + dst, return_inverse=True)
    order = np.argsort(src * len(dst) + dst)
    block |= {
        "itself": dst[: len(nodes)],
        "src": src[order],
        "dst": dst[order],
        "weight": weight[order],
    }

    peers, node_indices = np.divmod(np.unique(peers * len(nodes) + src), len(nodes))
    peers, offsets = np.unique(peers, return_index=True)
    return block, {
        "block": peers.astype(np.int32),
        "start": offsets,
        "place": node_indices,
    }


def _move_nodes(
    block: Arrays,
    communities: np.ndarray,
    volumes: np.ndarray,
    total_weight: float,
    schedule: Pace,
) -> Arrays:
    """Score each (node, adjacent community) pair by modularity gain and choose each node's next community."""
    labels, first_idx, codes = np.unique(
        communities, return_index=True, return_inverse=True
    )
    pairs, edge_to_pair = np.unique(
        block["src"] * len(labels) + codes[block["dst"]], return_inverse=True
    )
    node, candidate = np.divmod(pairs, len(labels))
    is_current = candidate == codes[block["itself"]][node]
    degree = block["degree"][node]
    volume = volumes[first_idx][candidate]
    gain = np.bincount(edge_to_pair, block["weight"]) - degree * (
        (volume - degree * is_current) / total_weight
    )

    offsets = np.flatnonzero(np.diff(node, prepend=-1))
    is_best = True
    for criterion in (gain, volume, candidate):
        scores = np.where(is_best, criterion, -np.inf)
        is_best = scores == np.maximum.reduceat(scores, offsets)[node]
    current = np.flatnonzero(is_current)
    best = np.flatnonzero(is_best)

    # Moving all nodes at once would make neighbours swap communities indefinitely. To prevent this oscillation, a
    # move to a smaller community is half as likely as a move to a larger one, and is disabled in the first sweep.
    to_larger = (volume[best] > volume[current]) | (
        (volume[best] == volume[current]) & (candidate[best] < candidate[current])
    )
    move_prob = np.where(
        to_larger, schedule.share, schedule.share / 2 if schedule.sweep else 0.0
    )
    can_improve = gain[best] - gain[current] > TOLERANCE * total_weight
    chosen = np.where(
        can_improve & (_hash_to_uniform(block["seed"], schedule.sweep) < move_prob),
        best,
        current,
    )
    result = {
        "community": labels[candidate[chosen]],
        "own_pull": gain[current],
        "had_better": can_improve,
    }
    return {"node": block["node"], "degree": block["degree"], **result}


def _hash_to_uniform(seeds: np.ndarray, sweep: int) -> np.ndarray:
    """Return deterministic values in [0, 1] by scaling `xxhash64(node, sweep)`, given `xxhash64(node)` as seeds."""
    prime1 = 0x9E3779B185EBCA87
    prime2 = np.uint64(0xC2B2AE3D27D4EB4F)
    prime3 = np.uint64(0x165667B19E3779F9)
    bits = (seeds.view(np.uint64) + np.uint64(0x27D4EB2F165667C5 + 4)) ^ np.uint64(
        sweep * prime1 % 2**64
    )
    bits = (bits << 23 | bits >> 41) * prime2 + prime3
    bits = (bits ^ bits >> 33) * prime2
    bits = (bits ^ bits >> 29) * prime3
    return ((bits ^ bits >> 32) >> 1) / 2.0**63


def _serialize_arrays(arrays: Arrays) -> bytes:
    row = pa.table(
        {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, row.schema, options=options) as writer:
        writer.write_table(row)
    return sink.getvalue().to_pybytes()


def _deserialize_arrays(packed: pa.Scalar) -> Arrays:
    row = pa.ipc.open_stream(packed.as_py()).read_next_batch()
    return {name: row[name].values.to_numpy() for name in row.schema.names}
