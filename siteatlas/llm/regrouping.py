"""Group word positions across a corpus without creating a Spark row per word.

An *item* is a position in a document, plus the data needed to match it. Items are shuffled as compressed Arrow
packets, one per group and input chunk, and matched positions are shuffled back by document in the same way. With
very many groups the packets would be nearly empty, so each shuffle is then split into several stages, each of
which narrows the group range by a factor of at most `FAN_OUT`.

Matching runs before every shuffle stage, like a combiner, as well as in the final group. Items that match early
can be dropped from later stages, so groups stay small even if one passage makes up a third of the corpus.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from siteatlas.llm.batches import run_start_mask, release_memory
from siteatlas.session import shuffle_partitions

FAN_OUT = 512
# Groups may shrink to this fraction of their target size to increase parallelism.
MIN_GROUP_SHARE = 1 / 64

# Yields item tables with at least the columns `group`, `doc`, `content` and `position`.
ProduceFn = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.Table]]
# Returns two masks: the matched items, and the items still needed for comparison in later stages.
ExamineFn = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]

RUN = ("doc", "content", "start", "end")
_PACKETS = "slot int, origin long, is_found boolean, packet binary"


def estimate_num_groups(rows: DataFrame, n_items: int, group_size: int) -> int:
    """Return a group count that respects `group_size` and divides evenly across the shuffle partitions used."""
    n_partitions = min(
        shuffle_partitions(rows.sparkSession),
        int(n_items / (group_size * MIN_GROUP_SHARE)) + 1,
    )
    return (n_items // (group_size * n_partitions) + 1) * n_partitions


def find_in_groups(
    rows: DataFrame, produce_fn: ProduceFn, examine_fn: ExamineFn, n_groups: int
) -> DataFrame:
    """Return the positions matched by `examine_fn` in each (`doc`, `content`), as maximal [`start`, `end`) runs.

    Row order must be deterministic across task retries, because chunking determines which items are shuffled.
    """
    widths = [1]
    while widths[0] * FAN_OUT < n_groups:
        widths.insert(0, widths[0] * FAN_OUT)
    scatter_stages = [
        _ShuffleStage(examine_fn, n_groups, width, n_groups) for width in widths
    ]
    first_stage, *remaining_stages = scatter_stages + [
        _ShuffleStage(examine_fn, n_groups, None, width) for width in widths
    ]

    def run_first_stage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_idx, items in enumerate(produce_fn(batches)):
            yield from first_stage.send(
                TaskContext.get().partitionId() * (2**31 - 1) + chunk_idx, [items], []
            )

    def shuffle_by_slot(packets_df: DataFrame) -> DataFrame:
        partitioned_df = packets_df.repartitionById(
            min(shuffle_partitions(rows.sparkSession), n_groups), "slot"
        )
        return partitioned_df.sortWithinPartitions("slot", "origin")

    packets_df = rows.mapInArrow(run_first_stage, _PACKETS)
    for stage in remaining_stages:
        packets_df = shuffle_by_slot(packets_df).mapInArrow(stage.relay, _PACKETS)
    return shuffle_by_slot(packets_df).mapInArrow(
        _collect_runs, "doc long, content long, start int, end int"
    )


@dataclass(frozen=True)
class _ShuffleStage:
    """Routes items and matched runs to ranges of `item_width` and `found_width` groups, respectively.

    `item_width` is None once the items have reached their final group.
    """

    examine: ExamineFn
    n_groups: int
    item_width: int | None
    found_width: int

    def relay(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slot, item_tables, run_tables in _slots(batches):
            yield from self.send(slot, item_tables, run_tables)

    def send(
        self, origin: int, item_tables: list[pa.Table], run_tables: list[pa.Table]
    ) -> Iterator[pa.RecordBatch]:
        if any(map(len, item_tables)):
            items = pa.concat_tables(item_tables).combine_chunks()
            is_match, is_needed = self.examine(items)
            doc, content, position = (
                items[name].to_numpy()[is_match]
                for name in ("doc", "content", "position")
            )
            run_tables = [
                *run_tables,
                _merge_adjacent_runs(doc, content, position, position + 1),
            ]
            if self.item_width and is_needed.any():
                yield self._packets(
                    items, np.flatnonzero(is_needed), origin, self.item_width
                )
        if any(map(len, run_tables)):
            runs = pa.concat_tables(
                table.select(RUN) for table in run_tables
            ).combine_chunks()
            doc_groups = (
                runs["doc"].to_numpy() ^ runs["content"].to_numpy()
            ) % self.n_groups
            yield self._packets(
                runs.append_column("group", [doc_groups]),
                np.arange(len(runs)),
                origin,
                self.found_width,
            )

    def _packets(
        self, table: pa.Table, rows: np.ndarray, origin: int, width: int
    ) -> pa.RecordBatch:
        """Build one packet per range of `width` groups, using `origin` as a salt to pick one of the range's slots."""
        range_ids = table["group"].to_numpy()[rows] // width
        order = np.argsort(
            (range_ids - range_ids.min()).astype(np.uint16), kind="stable"
        )
        table, range_ids = table.take(rows[order]), range_ids[order]
        bounds = [*np.flatnonzero(run_start_mask(range_ids)), len(table)]
        base_slots = range_ids[bounds[:-1]].astype(np.int64) * width
        return pa.record_batch(
            {
                "slot": (
                    base_slots + origin % np.minimum(width, self.n_groups - base_slots)
                ).astype(np.int32),
                "origin": np.full(len(base_slots), origin),
                "is_found": np.full(
                    len(base_slots), "position" not in table.column_names
                ),
                "packet": [
                    _serialize_table(table[start:end])
                    for start, end in zip(bounds, bounds[1:])
                ],
            }
        )


def _collect_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, _, run_tables in _slots(batches):
        doc, content, start, end = (
            values.to_numpy()
            for values in pa.concat_tables(run_tables).select(RUN).columns
        )
        order = np.lexsort((start, content, doc))
        yield from _merge_adjacent_runs(
            doc[order], content[order], start[order], end[order]
        ).to_batches()


def _merge_adjacent_runs(
    doc: np.ndarray, content: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.Table:
    """Merge consecutive runs that overlap or are adjacent, provided they are in start order within one document."""
    is_boundary = (
        run_start_mask(doc) | run_start_mask(content) | (np.diff(start, prepend=0) < 0)
    )
    offset = np.cumsum(is_boundary) << 32
    max_end = np.maximum.accumulate(end + offset) - offset
    first_idx = np.flatnonzero(is_boundary | (start > np.roll(max_end, 1)))
    return pa.table(
        [
            doc[first_idx],
            content[first_idx],
            start[first_idx],
            np.maximum.reduceat(end, first_idx),
        ],
        list(RUN),
    )


def _slots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, list[pa.Table], list[pa.Table]]]:
    """Yield each slot with its deserialized item tables and matched-run tables."""
    rows_by_batch = (
        zip(batch["slot"].to_pylist(), batch["is_found"].to_pylist(), batch["packet"])
        for batch in batches
    )
    rows = (row for batch_rows in rows_by_batch for row in batch_rows)
    for slot, packets in groupby(rows, key=lambda row: row[0]):
        item_tables, run_tables = [], []
        for _, is_match, packet in packets:
            (run_tables if is_match else item_tables).append(
                _deserialize_table(packet.as_buffer())
            )
        yield slot, item_tables, run_tables
    release_memory()


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_table(packet: pa.Buffer) -> pa.Table:
    return pa.ipc.open_stream(
        packet, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
