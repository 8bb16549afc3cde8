"""Arrow and NumPy helpers for the work that tasks do on a batch of texts."""

import ctypes
import platform
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = 0x20
SLICE_BYTES = 4 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start, followed by their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run of integers; 0 for an empty run."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of null-free strings, end to end, and the offsets between them."""
    _, offsets, data = (wide := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_bytes(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.large_string()
) -> pa.Array:
    """The inverse of `utf8_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a batch between rows into parts of about `size` bytes, which bounds a task's working memory."""
    part = to_utf8_bytes(texts)[1][:-1] // size
    starts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(texts)]
    for start, end in zip(starts, starts[1:]):
        yield texts[start:end]


def map_slices(
    work: Callable[[pa.Array], pa.Array], texts: pa.Array, size: int = SLICE_BYTES
) -> pa.Array:
    """Apply a function to the `slices` of a batch and join its results."""
    return pa.concat_arrays([work(part) for part in iter_slices(texts, size)])


def release_memory() -> None:
    """Give freed memory back to the system. Allocators keep it otherwise, and the process outlives this work."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def make_struct_array(**fields) -> pa.StructArray:
    """A struct array from named arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split at ASCII white space: the distinct words, each word's index among them, and offsets by text."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    real = pc.binary_length(words).to_numpy() > 0
    coded = pc.dictionary_encode(words if real.all() else words.filter(real))
    return (
        coded.dictionary,
        coded.indices.to_numpy(),
        lengths_to_offsets(real)[lists.offsets.to_numpy()],
    )


def split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Like `split_words`, but losslessly: a chunk ends where a space follows something that is not white space.

    Tokenizers attach a space to the word after it, so no token crosses such a cut.
    """
    data, offsets = to_utf8_bytes(texts)
    spaces = np.flatnonzero((data[1:] == SPACE) & (data[:-1] > SPACE)) + 1
    # Outside ASCII, white space starts with the byte C2 or one of E1 to E3.
    two_back = data[np.maximum(spaces - 2, 0)]
    three_back = data[np.maximum(spaces - 3, 0)]
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[spaces[(two_back != 0xC2) & ((three_back < 0xE1) | (three_back > 0xE3))]] = (
        True
    )
    is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut)
    coded = pc.dictionary_encode(from_utf8_bytes(data, cuts))
    return coded.dictionary, coded.indices.to_numpy(), np.searchsorted(cuts, offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def hash_strings_vectorised(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, for dealing out words. It reads eight bytes at a time, with no call per string."""
    data, offsets = to_utf8_bytes(strings)
    lengths = np.diff(offsets)
    padded = np.append(data, np.zeros(8, np.uint8))
    pieces = (lengths + 7) >> 3
    skipped = 8 * concat_ranges(np.zeros_like(pieces), pieces)
    left = (np.repeat(lengths, pieces) - skipped).view(np.uint64)
    values = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))[
        np.repeat(offsets[:-1], pieces) + skipped
    ]
    values <<= 64 - 8 * np.minimum(left, 8)
    return segment_sums(
        mix64(values + mix64(left)).view(np.int64), lengths_to_offsets(pieces)
    ).view(np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one. The constants are those of the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def min_component_ids(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least id that each row reaches by the links between rows `a` and rows `b`."""
    nodes, root = np.unique(ids, return_inverse=True)
    while (apart := root[a] != root[b]).any():
        a, b = a[apart], b[apart]
        parent = np.arange(len(nodes))
        np.minimum.at(
            parent, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
        root = parent[root]
    return nodes[root]
