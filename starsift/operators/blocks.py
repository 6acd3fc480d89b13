"""Iterative message passing on a block-partitioned graph, without reshuffling its edges.

Nodes are hash-partitioned into blocks. The edges between two blocks form a *tile*, and each block
caches its side of the tile as a *port*. In each iteration, every port sends its peer one message
containing its node states, serialized in an order known to both. No ids are shuffled, and each
state is shuffled at most once per neighbouring block, rather than once per edge as in a join.
Edges and messages are compressed losslessly, and tasks decompress them one tile at a time.

A hot node has too many edges to fit in its block, so they are stored with its neighbours, which
send it partial sums. Other high-degree nodes also receive partial sums in any tile where the sums
take fewer values than the states they replace.
"""

import contextlib
import functools
import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from starsift.concurrency import run_concurrently
from starsift.operators.arrays import (
    from_bytes,
    register_pickle_by_value,
    to_bytes,
    to_lists,
    to_matrix,
    to_vectors,
)
from starsift.operators.joins import hot_keys
from starsift.sources.scratch import materialize, release
from starsift.sources.sizing import is_small

register_pickle_by_value(__name__)

ENDPOINTS = ("source", "target")

# Each task holds one block in memory, so these target sizes set the minimum block count.
_LINKS_PER_BLOCK = 2_000_000
_NODES_PER_BLOCK = 400_000
# Extra blocks increase parallelism, but each state is then replicated to more blocks.
_WORTHWHILE_LINKS = 50_000
_MAX_OPTIONAL_BLOCKS = 8
# Reserved port that lists a block's nodes and carries their states into the next iteration.
_HOME_PORT = -1
_MESSAGE_SCHEMA = "block int, port long, numbers binary"


class UpdateRule(NamedTuple):
    """A rule for updating a node's state from its neighbours. Matrices have a row per component.

    ``terms(neighbour_states, weights)`` yields each edge's contributions to its node's sums, and
    must be linear in the weights. ``update(sums, previous_states, constants)`` returns the new
    states. The first ``shown`` components of a state are sent to neighbours, and the first ``kept``
    are retained for the node's own next update.
    """

    terms: Callable[[np.ndarray, np.ndarray], Iterable[np.ndarray]]
    update: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    shown: int
    kept: int = 0


class _TileEdges(NamedTuple):
    """A tile's edges in one direction, with endpoints stored as tile-local node indices."""

    origins: np.ndarray
    goals: np.ndarray
    weights: np.ndarray


class Blocks:
    """Cached ports for a graph's source nodes, target nodes or both; see :func:`in_tiles`."""

    def __init__(self, ports: DataFrame, count: int, weights: int):
        self.ports = ports
        self.count = count
        self.weights = weights

    def nodes(self) -> DataFrame:
        """Return one row per ``node``."""
        return self.ports.select(F.explode("nodes").alias("node"))

    def start(self, rule: UpdateRule, state: Column) -> DataFrame:
        """Like :meth:`send`, but compute ``state`` from the ``node`` column within each block."""
        states = self.ports.select("block", F.explode("nodes").alias("node"))
        states = states.withColumn("state", state)
        return self._meet(
            self.ports,
            states,
            functools.partial(_build_initial_messages, rule),
            _MESSAGE_SCHEMA,
        )

    def send(self, rule: UpdateRule, states: DataFrame) -> DataFrame:
        """Build the outgoing messages, given a ``(node, state)`` row for every node."""
        partitioned = self._delivered(self._addressed(states.select("node", "state")))
        return self._meet(
            self.ports,
            partitioned,
            functools.partial(_build_initial_messages, rule),
            _MESSAGE_SCHEMA,
        )

    def relay(self, rule: UpdateRule, messages: DataFrame) -> DataFrame:
        """Fuse :meth:`receive` and :meth:`send` into one task per block."""
        relay = functools.partial(_update_and_build_messages, rule, self.weights)
        return self._meet(
            self.ports.drop("nodes"), self._delivered(messages), relay, _MESSAGE_SCHEMA
        )

    def receive(self, rule: UpdateRule, messages: DataFrame) -> DataFrame:
        """Compute the updated ``(node, state)`` of every node from its incoming messages."""
        node_type = self.ports.schema["nodes"].dataType.elementType.simpleString()
        receive = functools.partial(_compute_node_states, rule, self.weights)
        schema = f"node {node_type}, state array<double>"
        return self._meet(self.ports, self._delivered(messages), receive, schema)

    def receive_into(
        self, rule: UpdateRule, messages: DataFrame, labels: DataFrame
    ) -> DataFrame:
        """Like :meth:`receive`, but append the new ``state`` to each node's row in ``labels``.

        Labels are shuffled to the blocks, since a join would also shuffle the much larger states.
        """
        combined = messages.unionByName(
            self._addressed(labels), allowMissingColumns=True
        )
        receive = functools.partial(
            _append_node_states, rule, self.weights, labels.columns
        )
        schema = f"{labels.schema.toNullable().toDDL()}, state array<double>"
        return self._meet(self.ports, self._delivered(combined), receive, schema)

    def _addressed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("block", _block_of("node", self.count))

    def _delivered(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self.count, "block")

    def _meet(
        self, ports: DataFrame, rows: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        return (
            _group_by_block(ports)
            .cogroup(_group_by_block(rows))
            .applyInArrow(func, schema)
        )


@contextlib.contextmanager
def in_tiles(
    links: DataFrame, nodes: DataFrame | None = None
) -> Iterator[list[Blocks]]:
    """Partition materialized, undirected ``(source, target, *weights)`` edges into cached blocks.

    Without ``nodes``, the graph is bipartite, with one :class:`Blocks` for each side. With
    ``(node, *constants)`` rows, both endpoints belong to that set and share one :class:`Blocks`.
    """
    spark = links.sparkSession
    weight_cols = links.columns[2:]
    (num_edges, *node_counts), *hot_nodes = run_concurrently(
        spark,
        links.agg(F.count("*"), *map(F.approx_count_distinct, ENDPOINTS)).first,
        *[functools.partial(hot_keys, links, endpoint) for endpoint in ENDPOINTS],
    )
    side_groups = [(0,), (1,)] if nodes is None else [(0, 1)]
    min_blocks = len(side_groups[0]) * max(
        num_edges / _LINKS_PER_BLOCK, max(node_counts) / _NODES_PER_BLOCK
    )
    max_useful_blocks = num_edges // _WORTHWHILE_LINKS if is_small(links) else num_edges
    parallel_blocks = min(
        max_useful_blocks, spark.sparkContext.defaultParallelism, _MAX_OPTIONAL_BLOCKS
    )
    num_blocks = max(1, math.ceil(min_blocks), parallel_blocks)

    with contextlib.ExitStack() as cleanup:
        tiles = materialize(_build_tiles(links, num_blocks, hot_nodes))
        cleanup.callback(release, tiles)
        cached_ports = [
            _build_ports(tiles, sides, nodes, num_blocks).persist()
            for sides in side_groups
        ]
        for ports in cached_ports:
            cleanup.callback(ports.unpersist)
        # Spark only uses a cached DataFrame's partitioning once the cache is populated.
        run_concurrently(spark, *[ports.count for ports in cached_ports])
        yield [Blocks(ports, num_blocks, len(weight_cols)) for ports in cached_ports]


def _block_of(node_col: str, count: int) -> Column:
    return F.pmod(F.xxhash64(node_col), F.lit(count)).cast("int")


def _group_by_block(df: DataFrame) -> GroupedData:
    """Group by block, re-aliasing columns because both sides of a cogroup may share lineage."""
    return df.toDF(*df.columns).groupBy("block")


def _build_tiles(links: DataFrame, count: int, hot_nodes: list) -> DataFrame:
    """Build one row per ``tile``, an id encoding its two blocks and a hot-node bit per endpoint."""
    weight_cols = links.columns[2:]
    node_type = links.schema["source"].dataType.simpleString()
    links = links.dropna(subset=ENDPOINTS)
    is_hot_source, is_hot_target = (
        F.col(name).isin(*ids) for name, ids in zip(ENDPOINTS, hot_nodes, strict=True)
    )
    is_hot_source = is_hot_source.eqNullSafe(True)
    is_hot_target = is_hot_target.eqNullSafe(True)
    if all(hot_nodes):
        # Only an edge between two hot nodes can have more duplicates than fit in a task.
        both_hot = is_hot_source & is_hot_target
        merged = (
            links.filter(both_hot).groupBy(*ENDPOINTS).agg(*map(F.sum, weight_cols))
        )
        links = links.filter(~both_hot).union(merged)
    block_pair = _block_of("source", count).cast("long") * count + _block_of(
        "target", count
    )
    tile_id = 4 * block_pair + is_hot_source.cast("int") + 2 * is_hot_target.cast("int")
    endpoint_fields = ", ".join(
        f"{name}s array<{node_type}>, {name}_at binary" for name in ENDPOINTS
    )
    return (
        links.withColumn("tile", tile_id)
        .repartition(2 * count - 1, "tile")
        .groupBy("tile")
        .applyInArrow(_pack_tile, f"tile long, {endpoint_fields}, weights binary")
    )


def _pack_tile(links: pa.Table) -> pa.Table:
    """Pack a tile into one row of dictionary-encoded endpoints and serialized weights."""
    packed = {"tile": links["tile"][:1]}
    for endpoint in ENDPOINTS:
        encoded = links[endpoint].combine_chunks().dictionary_encode()
        packed[f"{endpoint}s"] = _to_single_list_array(encoded.dictionary)
        packed[f"{endpoint}_at"] = [to_bytes(encoded.indices.to_numpy())]
    weights = [
        column.to_numpy() for column in links.drop_columns(["tile", *ENDPOINTS]).columns
    ]
    return pa.table(
        {**packed, "weights": [to_bytes(np.concatenate(weights, dtype=float))]}
    )


def _build_ports(
    tiles: DataFrame, sides: tuple, nodes: DataFrame | None, count: int
) -> DataFrame:
    """Build ports for the given sides of each tile, plus home ports, in one partition per block."""

    def build_port(side: int) -> Column:
        endpoint = ENDPOINTS[side]
        peer_endpoint = ENDPOINTS[1 - side]
        blocks = [
            F.expr(f"int(tile div 4 {operator} {count})") for operator in ("div", "%")
        ]
        is_hot = [F.expr(f"bit_get(tile, {bit}) = 1") for bit in (0, 1)]
        stores_edges = ~is_hot[side] | is_hot[1 - side]
        return F.struct(
            blocks[side].alias("block"),
            (2 * F.col("tile") + side).alias("port"),
            blocks[1 - side].alias("peer"),
            is_hot[side].alias("gets_sums"),
            is_hot[1 - side].alias("sends_sums"),
            F.when(stores_edges, F.col(f"{endpoint}_at")).alias("own_at"),
            F.when(stores_edges, F.col(f"{peer_endpoint}_at")).alias("other_at"),
            F.when(stores_edges, F.col("weights")).alias("weights"),
            F.col(f"{endpoint}s").alias("nodes"),
        )

    ports = tiles.select(F.inline(F.array(*map(build_port, sides))))
    fields = ", ".join(f"{name} {dtype}" for name, dtype in ports.dtypes)
    schema = f"{fields}, slots array<int>"
    grouped = _group_by_block(ports.repartitionById(count, "block"))
    if nodes is None:
        indexed = grouped.applyInArrow(
            lambda block_ports: _assign_node_slots(block_ports, None), schema
        )
    else:
        block_nodes = nodes.withColumn(
            "block", _block_of("node", count)
        ).repartitionById(count, "block")
        indexed = grouped.cogroup(_group_by_block(block_nodes)).applyInArrow(
            _assign_node_slots, schema
        )
    return indexed.repartitionById(count, "block").sortWithinPartitions("block")


def _assign_node_slots(ports: pa.Table, nodes: pa.Table | None) -> pa.Table:
    """Store a block's nodes and constants in its home port, indexed by each port's ``slots``."""
    if nodes is None:
        node_ids, constants = pc.unique(pc.list_flatten(ports["nodes"])), []
    else:
        node_ids = nodes["node"].combine_chunks()
        constants = [
            column.to_numpy()
            for column in nodes.drop_columns(["node", "block"]).columns
        ]
    # Sort for determinism: a block recomputed after a failure must match messages already sent.
    order = pc.sort_indices(node_ids).to_numpy()
    node_ids = node_ids.take(order)
    port_nodes = ports["nodes"].combine_chunks()
    slots = to_lists(
        pc.index_in(port_nodes.flatten(), node_ids),
        port_nodes.value_lengths().to_numpy(),
    )
    home_port = {
        "block": (ports if len(ports) else nodes)["block"][:1],
        "port": [_HOME_PORT],
        "weights": [to_bytes(np.array([column[order] for column in constants], float))],
        "nodes": _to_single_list_array(node_ids),
        "slots": _to_single_list_array(np.arange(len(node_ids), dtype=np.int32)),
    }
    tables = [
        ports.drop_columns("nodes").append_column("slots", slots),
        pa.table(home_port),
    ]
    indexed = pa.concat_tables(tables, promote_options="default")
    return indexed.select([*ports.schema.names, "slots"])


def _build_initial_messages(
    rule: UpdateRule, ports: pa.Table, states: pa.Table
) -> pa.Table:
    ports_by_id = _index_by_port(ports)
    indices = pc.index_in(
        ports_by_id[_HOME_PORT]["nodes"].values, states["node"].combine_chunks()
    )
    return _build_messages(
        rule, ports_by_id, to_matrix(states["state"].take(indices).combine_chunks()).T
    )


def _update_and_build_messages(
    rule: UpdateRule, weights: int, ports: pa.Table, messages: pa.Table
) -> pa.Table:
    ports_by_id = _index_by_port(ports)
    return _build_messages(
        rule, ports_by_id, _compute_updated_states(rule, weights, ports_by_id, messages)
    )


def _compute_node_states(
    rule: UpdateRule, weights: int, ports: pa.Table, messages: pa.Table
) -> pa.Table:
    ports_by_id = _index_by_port(ports)
    states = _compute_updated_states(rule, weights, ports_by_id, messages)
    return pa.table(
        {"node": ports_by_id[_HOME_PORT]["nodes"].values, "state": to_vectors(states.T)}
    )


def _append_node_states(
    rule: UpdateRule, weights: int, columns: list[str], ports: pa.Table, rows: pa.Table
) -> pa.Table:
    if not len(ports):
        return pa.table({})
    states = _compute_node_states(
        rule, weights, ports, rows.filter(rows["port"].is_valid())
    )
    labels = rows.select(columns).filter(rows["port"].is_null())
    aligned_labels = labels.take(
        pc.index_in(states["node"], labels["node"].combine_chunks())
    )
    return aligned_labels.append_column("state", states["state"])


def _compute_updated_states(
    rule: UpdateRule, weights: int, ports: dict, messages: pa.Table
) -> np.ndarray:
    """Aggregate a block's incoming messages and apply the update rule to its nodes."""
    inbox = _index_by_port(messages)
    num_nodes = len(ports[_HOME_PORT]["slots"])
    num_terms = _term_count(rule, weights)
    sums = np.zeros((num_nodes, num_terms))
    for port_id, port in ports.items():
        if port_id != _HOME_PORT:
            slots = _get_slots(port)
            payload = _decode_array(inbox[port_id]["numbers"])
            if not port["gets_sums"].as_py():
                links = _decode_links(port, "other_at", "own_at")
                if port["sends_sums"].as_py():
                    payload = _compute_tile_sums(
                        rule, links, payload.reshape(rule.shown, -1)
                    )
                else:
                    payload = _sums_from_compressed(rule, links, payload)
            sums[slots] += payload.reshape(num_terms, -1).T
    previous_states = (
        _decode_array(inbox[_HOME_PORT]["numbers"]) if rule.kept else np.empty(0)
    )
    constants = _decode_array(ports[_HOME_PORT]["weights"])
    return rule.update(
        sums.T, previous_states.reshape(-1, num_nodes), constants.reshape(-1, num_nodes)
    )


def _build_messages(rule: UpdateRule, ports: dict, states: np.ndarray) -> pa.Table:
    """Build each port's message to its peer from the block's ``states``."""
    messages = []
    shared_states = np.ascontiguousarray(states[: rule.shown])

    def append_message(block: pa.Scalar, port_id: int, payload: np.ndarray) -> None:
        message = {
            "block": pa.repeat(block, 1),
            "port": [port_id],
            "numbers": [to_bytes(payload)],
        }
        messages.append(pa.record_batch(message))

    for port_id, port in ports.items():
        if port_id != _HOME_PORT:
            outgoing = shared_states.take(_get_slots(port), axis=1)
            if port["sends_sums"].as_py():
                outgoing = _compute_tile_sums(
                    rule, _decode_links(port, "own_at", "other_at"), outgoing
                )
            elif not port["gets_sums"].as_py():
                outgoing = _compress_states(
                    rule, _decode_links(port, "own_at", "other_at"), outgoing
                )
            append_message(port["peer"], port_id ^ 1, outgoing)
        elif rule.kept:
            append_message(port["block"], _HOME_PORT, states[: rule.kept])
    return pa.Table.from_batches(messages) if messages else pa.table({})


def _compress_states(
    rule: UpdateRule, links: _TileEdges, states: np.ndarray
) -> np.ndarray:
    """Return the states that low-degree targets need, then partial sums for high-degree targets."""
    is_high_degree, is_required = _split_by_degree(rule, links)
    if not is_high_degree.any():
        return states
    sources, targets, weights = (
        field[..., is_high_degree[links.goals]] for field in links
    )
    sums = _compute_tile_sums(
        rule, _TileEdges(sources, is_high_degree.cumsum()[targets] - 1, weights), states
    )
    return np.append(states[:, is_required], sums)


def _sums_from_compressed(
    rule: UpdateRule, links: _TileEdges, message: np.ndarray
) -> np.ndarray:
    """Compute the sums for all of a tile's targets from a :func:`_compress_states` message."""
    is_high_degree, is_required = _split_by_degree(rule, links)
    if not is_high_degree.any():
        return _compute_tile_sums(rule, links, message.reshape(rule.shown, -1))
    source_states, partial_sums = np.split(message, [rule.shown * is_required.sum()])
    states = np.zeros((rule.shown, len(is_required)))
    states[:, is_required] = source_states.reshape(rule.shown, -1)
    sums = _compute_tile_sums(rule, links, states)
    sums[:, is_high_degree] = partial_sums.reshape(len(sums), -1)
    return sums


def _split_by_degree(
    rule: UpdateRule, links: _TileEdges
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the high-degree targets and of the sources that other targets require.

    Both ports compute the same masks. A state only counts as saved if no other edge in the tile
    uses it, so pre-aggregation never increases message size.
    """
    out_degrees = np.bincount(links.origins)
    values_saved = rule.shown * np.bincount(
        links.goals, out_degrees[links.origins] == 1
    )
    is_high_degree = values_saved > _term_count(rule, len(links.weights))
    return is_high_degree, np.bincount(links.origins, ~is_high_degree[links.goals]) > 0


def _compute_tile_sums(
    rule: UpdateRule, links: _TileEdges, states: np.ndarray
) -> np.ndarray:
    """Sum a tile's edge contributions by target node, given the source nodes' states."""
    terms = rule.terms(states.take(links.origins, axis=1), links.weights)
    return np.array([np.bincount(links.goals, term) for term in terms])


def _term_count(rule: UpdateRule, weights: int) -> int:
    return sum(1 for _ in rule.terms(np.empty((rule.shown, 0)), np.empty((weights, 0))))


def _decode_links(port: dict, source_col: str, target_col: str) -> _TileEdges:
    sources, targets = (
        _decode_array(port[name]).astype(np.intp) for name in (source_col, target_col)
    )
    return _TileEdges(
        sources, targets, _decode_array(port["weights"]).reshape(-1, len(targets))
    )


def _index_by_port(table: pa.Table) -> dict[int, dict[str, pa.Scalar]]:
    """Return the rows keyed and sorted by port id."""
    names = table.schema.names
    rows = [
        dict(zip(names, row, strict=True)) for row in zip(*table.columns, strict=True)
    ]
    return dict(sorted((row["port"].as_py(), row) for row in rows))


def _get_slots(port: dict) -> np.ndarray:
    return port["slots"].values.to_numpy()


def _decode_array(scalar: pa.BinaryScalar) -> np.ndarray:
    return from_bytes(scalar.as_buffer())


def _to_single_list_array(values: pa.Array | np.ndarray) -> pa.ListArray:
    return to_lists(values, np.array([len(values)]))
