"""Shuffle large numbers of narrow integer rows as compressed packets.

A corpus has about as many n-grams as words. As Spark rows they would take ten times the space of the
text, so each task pre-aggregates them in NumPy and sends one packet per destination slot (logical partition).
Rows are represented as an int64 array of shape (columns, rows), whose last column is an additive weight.
Memory copies dominate the cost, so rows in transit are held as a list of columns with narrower dtypes.
"""

import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlens.llm import arrays
from meterlens.llm.frames import write_table

Columns = np.ndarray | Sequence[np.ndarray]
RowExtractor = Callable[[dict[str, pa.Scalar]], Columns]

_PACKET_SCHEMA = "slot long, packet binary"
# Fibonacci hashing multiplier: 2^64 divided by the golden ratio.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
# Rows per chunk, sized so that their hashes stay in the CPU cache between passes.
_CACHED_ROWS = 1 << 15


def _make_compressor() -> zstandard.ZstdCompressor:
    """Create a compressor with reduced match search: numeric bytes have runs and skewed frequencies but few repeats."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST, hash_log=8, min_match=7, window_log=17
    )
    return zstandard.ZstdCompressor(compression_params=params)


def pack(columns: Columns, compressor: zstandard.ZstdCompressor | None = None) -> bytes:
    """Compress columns into a packet. Byte planes are encoded separately, so small and sorted values compress well."""
    n_rows = len(columns[0])
    min_values = [int(column.min()) if n_rows else 0 for column in columns]
    widths = [
        ((int(column.max(initial=min_value)) - min_value).bit_length() + 7) // 8
        for column, min_value in zip(columns, min_values)
    ]
    stream = (compressor or _make_compressor()).compressobj()
    parts = [
        stream.compress(
            np.array([len(columns), n_rows, *min_values, *widths], "<i8").tobytes()
        )
    ]
    for column, min_value, width in zip(columns, min_values, widths):
        for byte in range(width):
            column = column >> 8 if byte else column - min_value
            parts += stream.compress(column.astype(np.uint8)), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([*parts, stream.flush()])


def unpack(packet: bytes) -> np.ndarray:
    """Decompress a packet created by `pack` into an int64 array."""
    return np.stack(unpack_narrow(packet), dtype=np.int64)


def unpack_narrow(
    packet: bytes, decompressor: zstandard.ZstdDecompressor | None = None
) -> list[np.ndarray]:
    """Decompress a packet into columns with narrow signed dtypes. The values fit, but arithmetic may overflow."""
    stream = (decompressor or zstandard.ZstdDecompressor()).stream_reader(packet)
    n_columns, n_rows = np.frombuffer(stream.read(16), "<i8").tolist()
    columns = []
    for min_value, width in (
        np.frombuffer(stream.read(16 * n_columns), "<i8").reshape(2, -1).T.tolist()
    ):
        max_magnitude = max(-min_value, min_value + 256**width)
        itemsize = next(
            (size for size in (1, 2, 4) if 2 * max_magnitude <= 256**size), 8
        )
        column = np.zeros(n_rows, f"<i{itemsize}")
        for byte in range(width):
            column.view(np.uint8)[byte::itemsize] = np.frombuffer(
                stream.read(n_rows), np.uint8
            )
        column += min_value
        columns.append(column)
    return columns


def row_hashes(columns: Columns) -> np.ndarray:
    """Return a non-negative hash of each row, independent of the column dtypes."""
    hashes = np.ones(len(columns[0]), np.int64)
    bits = hashes.view(np.uint64)
    for column in columns:
        hashes += column
        bits *= _GOLDEN_RATIO
        bits ^= bits >> np.uint64(29)
    bits >>= np.uint64(1)
    return hashes


def hashes_to_buckets(hashes: np.ndarray, n_buckets: int | np.ndarray) -> np.ndarray:
    """Map hashes to the range [0, `n_buckets`) by multiply-shift, which is much cheaper than modulo."""
    return (hashes >> 32) * n_buckets >> 31


def argsort_rows(columns: Columns) -> np.ndarray:
    """Return the indices that sort rows of non-negative integers.

    NumPy's sort is several times faster than its argsort, so each pass packs the row index and as many
    key bits as fit into one integer and sorts that, starting from the least significant bits.
    """
    order = row_indices = np.arange(len(columns[0]))
    index_bits = len(row_indices).bit_length()
    for key in _bit_fields(columns, index_bits):
        packed = key if order is row_indices else key.take(order)
        packed |= row_indices
        packed.sort()
        packed &= (1 << index_bits) - 1
        order = packed if order is row_indices else order.take(packed)
    return order


def _bit_fields(columns: Columns, reserved_bits: int) -> Iterator[np.ndarray]:
    """Yield each row's bits packed into integers, least significant first, with the lowest `reserved_bits` left 0."""
    key = np.zeros(len(columns[0]), np.int64)
    used_bits = reserved_bits
    for column in columns[::-1]:
        column_bits = int(column.max(initial=0)).bit_length()
        while used_bits + column_bits > 63:
            available_bits = 63 - used_bits
            key |= np.left_shift(
                column & (1 << available_bits) - 1, used_bits, dtype=np.int64
            )
            yield key
            key, used_bits = np.zeros_like(key), reserved_bits
            column = column >> available_bits
            column_bits = column_bits - available_bits
        key |= np.left_shift(column, used_bits, dtype=np.int64)
        used_bits += column_bits
    yield key


def row_keys(columns: Columns) -> np.ndarray:
    """Encode each row of non-negative integers as a single integer key that preserves order and equality."""
    keys = columns[0]
    for column in columns[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + column
    return keys


def run_starts(columns: Columns) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def sum_by_key(columns: Columns, n_keys: int) -> np.ndarray:
    """Sort by the first `n_keys` columns, and sum the weights of adjacent rows that match on all non-weight columns."""
    columns = list(columns)
    _sum_by_key_in_place(columns, n_keys)
    return np.stack(columns, dtype=np.int64)


def _sum_by_key_in_place(columns: list[np.ndarray], n_keys: int) -> None:
    """Apply `sum_by_key` in place, replacing one column at a time to save memory. Only the weights are upcast."""
    order = argsort_rows(columns[:n_keys])
    for i, column in enumerate(columns):
        columns[i] = column.take(order)
    starts = run_starts(columns[:-1])
    if len(starts) < len(order):
        for i in range(len(columns) - 1):
            columns[i] = columns[i].take(starts)
        columns[-1] = arrays.segment_sums(columns[-1], np.append(starts, len(order)))


def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    """Yield each row of the record batches as a dict of Arrow scalars."""
    for batch in batches:
        for row in range(len(batch)):
            yield {name: batch[name][row] for name in batch.schema.names}


@dataclass(frozen=True)
class Exchange:
    """A shuffle that groups rows by slot and sorts them by their first `keys` columns.

    Slots are processed in `waves` passes of one shuffle each, so only one wave's rows are on disk at a time.
    A task writes to at most `fan_out` slots. With more slots, rows are routed through multiple hops, so that
    packets stay large at any corpus size. `combine_early` also enables map-side aggregation of equal rows.
    """

    keys: int
    slots: int
    slot_of: Callable[[Columns], np.ndarray]
    waves: int
    fan_out: int
    combine_early: bool = False

    def run(
        self,
        sources: DataFrame,
        extract_rows: RowExtractor,
        reduce_slot: Callable[[np.ndarray, dict], dict],
        schema: str,
        output_dir: str,
        side_inputs: DataFrame | None = None,
    ) -> DataFrame:
        """Shuffle each source's extracted rows, reduce each slot with its side input row, and write the results."""
        result_schema = to_arrow_schema(StructType.fromDDL(schema))

        def reduce_group(group: pa.Table) -> pa.Table:
            packets = group["packet"].drop_null()
            (side_input,) = group.filter(group["packet"].is_null()).to_pylist() or [{}]
            side_input["slot"] = group["slot"][0].as_py()
            results = (
                [reduce_slot(sum_by_key(_unpack_all(packets), self.keys), side_input)]
                if len(packets)
                else []
            )
            return pa.Table.from_pylist(results, result_schema)

        wave_results = []
        for wave in range(min(self.waves, self.slots)):
            packets = self._send(sources, extract_rows, wave)
            if side_inputs is not None:
                wave_side_inputs = side_inputs.where(col("slot") % self.waves == wave)
                packets = packets.unionByName(
                    wave_side_inputs, allowMissingColumns=True
                )
            wave_results.append(
                write_table(
                    packets.groupBy("slot").applyInArrow(reduce_group, schema),
                    f"{output_dir}/wave-{wave}",
                )
            )
        return reduce(DataFrame.unionByName, wave_results)

    def _send(
        self, sources: DataFrame, extract_rows: RowExtractor, wave: int
    ) -> DataFrame:
        # Balance the fan-out across hops. A hop at the full fan-out would make packets as small as without relaying.
        n_hops = next(n for n in itertools.count(1) if self.fan_out**n >= self.slots)
        hop_fan_out = next(n for n in itertools.count(1) if n**n_hops >= self.slots)
        spans = [hop_fan_out**hop for hop in reversed(range(n_hops))]

        def pack_wave(columns: Columns) -> pa.Table:
            slots = self._slots_of(columns)
            return self._split(
                columns,
                slots,
                np.flatnonzero(slots // self.waves * self.waves + wave == slots),
                spans[0],
            )

        def emit_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for source in cells(batches):
                yield from pack_wave(extract_rows(source)).to_batches()

        def make_relay(span: int) -> Callable[[pa.Table], pa.Table]:
            def relay_packets(group: pa.Table) -> pa.Table:
                columns = _unpack_all(group["packet"])
                return self._split(
                    columns, self._slots_of(columns), np.arange(len(columns[0])), span
                )

            return relay_packets

        packets = sources.mapInArrow(emit_packets, _PACKET_SCHEMA)
        for span in spans[1:]:
            packets = packets.groupBy("slot").applyInArrow(
                make_relay(span), _PACKET_SCHEMA
            )
        return packets

    def _slots_of(self, columns: Columns) -> np.ndarray:
        slots = np.empty(len(columns[0]), np.int32)
        for start in range(0, len(slots), _CACHED_ROWS):
            chunk = slice(start, start + _CACHED_ROWS)
            slots[chunk] = self.slot_of([column[chunk] for column in columns])
        return slots

    def _split(
        self, columns: Columns, slots: np.ndarray, row_indices: np.ndarray, span: int
    ) -> pa.Table:
        """Pack the selected rows into one packet per `span` slots. Their keys determine the slot within the span."""
        targets = slots.take(row_indices) // span
        if not self.combine_early:
            order = argsort_rows([targets])
            targets, row_indices = targets.take(order), row_indices.take(order)
        routed_columns = [targets, *(column.take(row_indices) for column in columns)]
        if self.combine_early:
            _sum_by_key_in_place(routed_columns, 1 + self.keys)
        targets, *payload = routed_columns
        starts = run_starts([targets])
        compressor = _make_compressor()
        slot_offset = (
            sum(int(column.sum()) for column in payload[: self.keys]) % span
            if span > 1
            else 0
        )
        bounds = itertools.pairwise([*starts.tolist(), len(targets)])
        packets = [
            pack([column[start:end] for column in payload], compressor)
            for start, end in bounds
        ]
        target_slots = targets[starts].astype(np.int64) * span + slot_offset
        return pa.table(
            {"slot": target_slots, "packet": pa.array(packets, pa.binary())}
        )


def _unpack_all(packets: pa.ChunkedArray) -> list[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    parts = [unpack_narrow(packet.as_py(), decompressor) for packet in packets]
    return [np.concatenate(column) for column in zip(*parts)]
