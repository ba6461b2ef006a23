"""Near-duplicate detection for embeddings, using cosine similarity within spherical k-means cells.

This follows Abbas et al., "SemDeDup", 2023, but also finds pairs that span a cell boundary: a
vector near the boundary is replicated from its primary (``home``) cell to the adjacent one.
Oversized cells are split recursively by k-means, so the work per vector stays constant at any scale.

The *core* of a cell is the set of vectors within half the threshold angle of its centroid. These
form a clique, so they are only compared with vectors outside the core. A large group of
near-duplicates forms such a core and is processed in linear time.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    flatten,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from touchline.llm.batches import lengths_to_offsets
from touchline.llm.columns import with_struct_fields
from touchline.llm.components import find_components, spanning_edges, star_edges
from touchline.llm.sampling import collect_sample, seeded_sample
from touchline.llm.spherical_cells import Cells, as_matrix, blocks, l2_normalize
from touchline.llm.tiles import read_tiles, assign_tiles
from touchline.operators.groups import lookup, skew_join
from touchline.scratch import materialize

# Each k-means fit targets at least the minimum cell count, capped by what its sample can support.
_FEWEST_CELLS = 8
_FEWEST_ROWS_PER_CELL = 16
_MOST_ROWS_PER_CELL = 512
# Number of rows of an oversized cell that one task reassigns.
_SPLIT_BLOCK_ROWS = 2**14
_ASSIGNMENT_SCHEMA = "home bigint, core boolean, entered array<bigint>"


def _digest() -> Column:
    return struct(xxhash64("vector").alias("a"), xxhash64(lit(1), "vector").alias("b"))


def _compute_assignments(
    cells: Cells, threshold: float, vectors: pa.ListArray, is_primary: np.ndarray
) -> Iterator[pa.StructArray]:
    for block in blocks(len(vectors), cells.centroids):
        points = l2_normalize(as_matrix(vectors[block], cells.centroids.shape[1]))
        primary_cells, is_core, membership = cells.place(
            points, is_primary[block], threshold
        )
        cell_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(membership.sum(axis=1)), np.nonzero(membership)[1]
        )
        yield pa.StructArray.from_arrays(
            [primary_cells, is_core, cell_lists], ["home", "core", "entered"]
        )


def _child_cell_ids(parent: Column) -> dict[str, Column]:
    """Hash the local cell indices in ``_ASSIGNMENT_SCHEMA`` into ids unique across parent cells."""
    cell_ids = transform("entered", lambda cell: xxhash64(parent, cell))
    return {"home": xxhash64(parent, "home"), "entered": cell_ids}


def _cell_count(n_vectors: int, cell_size: int, max_fit_rows: int) -> int:
    n_cells = max(math.ceil(n_vectors / cell_size), _FEWEST_CELLS)
    return min(n_cells, math.ceil(min(n_vectors, max_fit_rows) / _FEWEST_ROWS_PER_CELL))


def _assign_initial_cells(
    df: DataFrame,
    threshold: float,
    recall_loss: float,
    cell_size: int,
    max_fit_rows: int,
    seed: int,
) -> DataFrame:
    """Deduplicate vectors into nodes and assign them to k-means cells fitted on a sample."""
    hashed = df.select("vector", xxhash64("vector", lit(seed)).alias("order"))
    n_vectors, dim = hashed.agg(
        approx_count_distinct("order"), F.max(size("vector"))
    ).first()
    cells = Cells(np.ones((1, 1), np.float32), 0, 0)
    if n_vectors:
        n_cells = _cell_count(n_vectors, cell_size, max_fit_rows)
        sample = collect_sample(
            hashed, min(n_cells * _MOST_ROWS_PER_CELL, max_fit_rows), "order"
        )
        points = l2_normalize(as_matrix(sample["vector"].combine_chunks(), dim))
        cells = Cells.fit(points, n_cells, threshold, recall_loss)

    @arrow_udf(_ASSIGNMENT_SCHEMA)
    def assign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            yield from _compute_assignments(
                cells, threshold, vectors, np.ones(len(vectors), bool)
            )

    nodes = df.groupBy("vector").agg(
        count("*").alias("copies"), F.min("vec_id").alias("first")
    )
    # Cosine similarity is undefined for vectors of different lengths, so each length gets its own cells.
    assigned = with_struct_fields(nodes, assign("vector")).withColumns(
        _child_cell_ids(size("vector"))
    )
    id_columns = {"digest": _digest(), "node": monotonically_increasing_id()}
    return materialize(assigned.withColumns(id_columns))


def _split_cells(
    assigned: DataFrame,
    oversized_cells: DataFrame,
    threshold: float,
    recall_loss: float,
    cell_size: int,
    max_fit_rows: int,
    seed: int,
) -> DataFrame:
    """Fit a k-means model per oversized cell and reassign its members to the child cells.

    Core vectors stay in the parent cell and are still compared with all its original members.
    """

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("order")
        (cell,) = sample.select(["cell", "size", "blocks", "vector"])[:1].to_pylist()
        points = l2_normalize(
            as_matrix(sample["vector"].combine_chunks(), len(cell.pop("vector")))
        )
        n_cells = _cell_count(cell.pop("size"), cell_size, max_fit_rows)
        cells = Cells.fit(points, n_cells, threshold, recall_loss)
        return pa.Table.from_pylist(
            [cell | vars(cells) | {"centroids": cells.centroids.tobytes()}]
        )

    def reassign(members: pa.Table, model: pa.Table) -> pa.Table:
        if not len(members):
            return pa.table({})
        (params,) = model.select(["centroids", "reach", "visitor_reach"]).to_pylist()
        vectors = members["vector"].combine_chunks()
        centroids = np.frombuffer(params.pop("centroids"), np.float32).reshape(
            -1, len(vectors[0])
        )
        is_primary = members["resident"].to_numpy()
        assignments = _compute_assignments(
            Cells(centroids, **params), threshold, vectors, is_primary
        )
        passthrough = members.select(["node", "cell", "resident", "has_core"])
        return passthrough.append_column("place", pa.chunked_array(assignments))

    sort_key = xxhash64("digest", lit(seed)).alias("order")
    members = lookup(
        assigned.withColumn("cell", explode("entered"))
        .filter("NOT core OR cell != home")
        .select("node", "vector", "cell", expr("cell = home AS resident"), sort_key),
        oversized_cells,
        ["cell"],
        "inner",
    )
    models = (
        seeded_sample(members.filter("resident"), max_fit_rows, col("order"), ["cell"])
        .groupBy("cell")
        .applyInArrow(
            fit,
            "cell bigint, blocks bigint, centroids binary, reach double, visitor_reach double",
        )
    )
    block_models = materialize(models).withColumn(
        "block", expr("explode(sequence(0L, blocks - 1))")
    )
    reassignments = (
        members.withColumn("block", pmod("order", "blocks"))
        .groupBy("cell", "block")
        .cogroup(block_models.groupBy("cell", "block"))
        .applyInArrow(
            reassign,
            f"node long, cell long, resident boolean, has_core boolean, place struct<{_ASSIGNMENT_SCHEMA}>",
        )
        .select("*", "place.*")
        .withColumns(_child_cell_ids(col("cell")))
        .groupBy("node")
        .agg(
            expr("max(home) FILTER (WHERE resident) AS new_home"),
            expr("max(core) FILTER (WHERE resident) AS new_core"),
            expr("collect_list(cell) FILTER (WHERE NOT has_core) AS left_behind"),
            flatten(collect_list("entered")).alias("new_cells"),
        )
    )
    updates = {
        "home": coalesce("new_home", "home"),
        "core": coalesce("new_core", "core"),
        "entered": expr(
            "coalesce(array_except(entered, left_behind) || new_cells, entered)"
        ),
    }
    return materialize(
        assigned.join(reassignments, "node", "left")
        .withColumns(updates)
        .select(assigned.columns)
    )


def assign_cells(
    df: DataFrame,
    threshold: float,
    recall: float,
    cell_size: int,
    max_fit_rows: int,
    seed: int,
) -> DataFrame:
    """Return one ``node`` per distinct ``vector``, with its cell assignments.

    ``home`` is the node's primary cell, and ``entered`` lists every cell it is assigned to.

    A cell is split while it has more than twice ``cell_size`` non-core primary members and is at
    most half the size of the largest cell split at the previous level. Each level may use two thirds
    of the remaining recall loss budget, which starts at ``1 - recall``.
    """
    recall_loss = (1 - recall) * 2 / 3
    fit_args = (cell_size, max_fit_rows, seed)
    assigned = _assign_initial_cells(df, threshold, recall_loss, *fit_args)
    max_size = math.inf
    while True:
        oversized_cells = (
            assigned.select("home", "core", explode("entered").alias("cell"))
            .groupBy("cell")
            .agg(
                expr("count_if(cell = home AND NOT core) AS size"),
                expr("any(cell = home AND core) AS has_core"),
                ceil(count("*") / _SPLIT_BLOCK_ROWS).alias("blocks"),
            )
            .filter((col("size") > 2 * cell_size) & (col("size") <= max_size / 2))
        )
        (max_size,) = oversized_cells.agg(F.max("size")).first()
        if not max_size:
            return assigned
        recall_loss /= 3
        assigned = _split_cells(
            assigned, oversized_cells, threshold, recall_loss, *fit_args
        )


def _adjacency_matrix(
    primaries: pa.RecordBatch,
    candidates: pa.RecordBatch,
    cosines: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Build the adjacency matrix of primary members and candidates, excluding pairs counted elsewhere."""
    cell = primaries["cell"][0].as_py()
    candidate_cells = candidates["home"].to_numpy()
    # Non-core primary members appear on both sides, so order by node id to count each pair once.
    is_core = primaries["core"].to_numpy(zero_copy_only=False)[:, None]
    in_order = primaries["node"].to_numpy()[:, None] < candidates["node"].to_numpy()
    adjacency = (cosines >= threshold) & (
        is_core | (candidate_cells != cell) | in_order
    )
    # Vectors replicated to each other's primary cells are compared twice; count them in the lower cell id.
    row_indices = primaries["entered"].value_parent_indices()
    cell_ids = primaries["entered"].flatten()
    for other_cell in np.unique(
        candidate_cells[(candidate_cells < cell) & adjacency.any(axis=0)]
    ):
        adjacency[
            np.ix_(
                row_indices.to_numpy()[cell_ids.to_numpy() == other_cell],
                candidate_cells == other_cell,
            )
        ] = False
    return adjacency


def _tile_edges(
    primaries: pa.RecordBatch, candidates: pa.RecordBatch, threshold: float
) -> pa.RecordBatch:
    """Return a tile's star edges and the number of rows linked to each node."""
    dim = len(primaries["vector"][0])
    left, right = (as_matrix(side["vector"], dim) for side in (primaries, candidates))
    left, right = (
        side / np.linalg.norm(side, axis=1, keepdims=True) for side in (left, right)
    )
    nodes, copies = (
        np.concatenate([primaries[name].to_numpy(), candidates[name].to_numpy()])
        for name in ("node", "copies")
    )
    degrees, edges = np.zeros_like(copies), []
    for block in blocks(len(primaries), right):
        cosines = left[block] @ right.T
        matched = np.flatnonzero(cosines.max(axis=0) >= threshold)
        adjacency = _adjacency_matrix(
            primaries[block], candidates.take(matched), cosines[:, matched], threshold
        )
        if adjacency.any():
            matched += len(primaries)
            degrees[block] += adjacency @ copies[matched]
            degrees[matched] += copies[block] @ adjacency
            rows, columns = spanning_edges(adjacency)
            edges.append([nodes[block][rows], nodes[matched][columns]])
    node, root = (
        star_edges(*np.concatenate(edges, axis=1)) if edges else (nodes[:0], nodes[:0])
    )
    linked_nodes = nodes[degrees > 0]
    results = [
        [node, root, np.zeros_like(node)],
        [linked_nodes, linked_nodes, degrees[degrees > 0]],
    ]
    return pa.record_batch(
        list(np.concatenate(results, axis=1)), names=["node", "root", "links"]
    )


def _iter_tile_edges(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, tiles in read_tiles(batches):
        yield from (
            _tile_edges(batch[primaries], batch[candidates], threshold)
            for primaries, candidates in tiles
        )


def _build_edges(assigned: DataFrame, threshold: float, tile_side: int) -> DataFrame:
    """Return (``node``, ``root``) edges with partial ``links`` counts to be summed per node."""
    primary_roles_sql = "if(core, array(false), array(false, true))"
    members = (
        assigned.select("node", "vector", "copies", "home", "core", "entered")
        .withColumn("cell", explode("entered"))
        .withColumn(
            "guest", expr(f"explode(if(cell = home, {primary_roles_sql}, array(true)))")
        )
        .withColumn("entered", when(~col("guest"), col("entered")))
    )
    tile_edges = assign_tiles(members, tile_side).mapInArrow(
        partial(_iter_tile_edges, threshold), "node bigint, root bigint, links bigint"
    )
    core_nodes = assigned.filter("core").select("node", "home", "copies")
    cores = core_nodes.groupBy("home").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    core_edges = lookup(core_nodes, cores, ["home"]).selectExpr(
        "node", "root", "total - copies AS links"
    )
    return tile_edges.unionByName(core_edges)


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.97,
    cell_size: int = 2048,
    max_fit_rows: int = 100_000,
    tile_side: int = 8192,
    seed: int = 42,
) -> DataFrame:
    """Link ``embedding`` arrays whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of other rows linked directly),
    ``component_id`` (smallest id in the connected component) and ``kept`` (this row has that id).

    Cells hold about ``cell_size`` distinct vectors. Each k-means model is fitted on at most
    ``max_fit_rows`` vectors, and then every vector is assigned to its nearest centroid; on ties, the
    first is its primary cell and it is replicated to the others. The replication margin around cell
    boundaries is calibrated on that sample, so that a fraction ``recall`` of the pairs at exactly
    ``threshold`` are compared, regardless of the directions in which the vectors vary. More similar
    pairs have higher recall, and a ``recall`` of 1 finds every link. Comparisons run in tiles of
    ``tile_side`` by ``tile_side`` vectors, and candidate pairs are never shuffled.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Vectors of different lengths are never linked to each other. Identical vectors are deduplicated
    before the search but still count as links, even for duplicate rows, which get the same result.
    A null id is never the smallest, and is kept only if its component has no non-null id. Other
    columns are ignored, and empty input produces empty output.
    """
    vector = col("embedding")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = coalesce(is_finite & exists(vector, lambda x: x != 0), lit(False))
    input_df = embeddings.select("vec_id", when(is_valid, vector).alias("vector"))
    valid_df = embeddings.filter(is_valid).select("vec_id", vector.alias("vector"))
    nodes = assign_cells(valid_df, threshold, recall, cell_size, max_fit_rows, seed)
    edges = materialize(_build_edges(nodes, threshold, tile_side))

    node_roots = materialize(
        nodes.join(find_components(edges.filter("node != root")), "node", "left")
        .join(edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .selectExpr(
            "digest",
            "first",
            "coalesce(root, node) AS root",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
    )
    component_ids = node_roots.groupBy("root").agg(F.min("first").alias("component_id"))
    components = skew_join(node_roots, component_ids, ["root"]).select(
        "digest", "n_links", "component_id"
    )
    valid_results = skew_join(
        valid_df.select("vec_id", _digest().alias("digest")), components, ["digest"]
    )
    invalid_results = input_df.filter("vector IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    results = valid_results.drop("digest").unionByName(invalid_results)
    return results.withColumn("kept", expr("vec_id <=> component_id"))
