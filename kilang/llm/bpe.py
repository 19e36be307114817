"""Byte-level BPE encoding and decoding.

Pre-tokenisation works on arrays over a whole batch of text: every code point gets a class, every
class is a function on four scanner states, and since composing such functions is associative a
block-wise scan gives the state at each character without stepping through the text. Token starts
follow from classes and states. The slices between them are merged pair by pair, each distinct
slice once per task. The result splits text as the usual pattern does:

    's|'t|'re|'ve|'m|'ll|'d| ?letters| ?digits| ?other signs|white space before white space|white space
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Code point classes.
OTHER, LETTER, NUMBER, SPACE, BREAK = range(5)
# An apostrophe that may open a contraction of one or two more letters.
SHORT, LONG = 5, 6

# Scanner states: a sign here would open a token; a run of signs is open; one or two letters
# of a contraction are still to come. A function on them is a byte, two bits per state.
FRESH, SIGNS, ONE_MORE, TWO_MORE = range(4)
STEPS = {
    OTHER: (SIGNS, SIGNS, SIGNS, SIGNS),
    LETTER: (FRESH, FRESH, FRESH, ONE_MORE),
    NUMBER: (FRESH, FRESH, FRESH, FRESH),
    SPACE: (SIGNS, SIGNS, SIGNS, SIGNS),
    BREAK: (FRESH, FRESH, FRESH, FRESH),
    SHORT: (ONE_MORE, SIGNS, SIGNS, SIGNS),
    LONG: (TWO_MORE, SIGNS, SIGNS, SIGNS),
}

NO_TOKEN = 1 << 40
LONG_SLICE = 64
CACHE_SLICES = 200_000
CHUNK_BYTES = 1_000_000


def _pack(step: tuple[int, ...]) -> int:
    return sum(to << (2 * at) for at, to in enumerate(step))


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class of each code point, packed step of each class, and packed compositions at ``first << 8 | then``."""
    kinds = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        major = unicodedata.category(chr(code))[0]
        if major in "LN":
            kinds[code] = LETTER if major == "L" else NUMBER
    white = [9, 10, 11, 12, 13, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    kinds[white] = BREAK
    kinds[32] = SPACE
    steps = np.array([_pack(STEPS[kind]) for kind in range(7)], np.uint8)
    packed = np.arange(256)
    compose = np.zeros((256, 256), np.uint8)  # [first, then]
    for at in range(4):
        middle = (packed >> (2 * at)) & 3
        compose |= (((packed[None, :] >> (2 * middle[:, None])) & 3) << (2 * at)).astype(np.uint8)
    return kinds, steps, compose.reshape(-1)


def _scan(steps: np.ndarray, compose: np.ndarray, width: int = 64) -> np.ndarray:
    """Composition of each step with all before it, by scanning blocks and then their totals."""
    n = len(steps)
    identity = _pack((0, 1, 2, 3))
    rows = -(-n // width)
    grid = np.full((width, rows), identity, np.uint8)
    padded = np.full(rows * width, identity, np.uint8)
    padded[:n] = steps
    grid[:] = padded.reshape(rows, width).T
    for at in range(1, width):
        grid[at] = compose[grid[at - 1].astype(np.uint16) << 8 | grid[at]]
    if rows > 1:
        ahead = np.concatenate(([np.uint8(identity)], _scan(grid[-1], compose, width)[:-1]))
        grid = compose[ahead.astype(np.uint16)[None, :] << 8 | grid]
    return grid.T.reshape(-1)[:n]


def token_starts(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Positions in ``codes`` where a pre-token starts.

    ``codes`` holds the code points of several texts, each followed by one line break that
    belongs to no text; ``first`` has the position of each text's first character.
    """
    kinds, steps, compose = _tables()
    kind = kinds[codes]
    n = len(codes)
    marked = kind.copy()
    for at in np.flatnonzero(codes == 39):
        following = codes[at + 1 : at + 3].tobytes().decode("utf-32-le")
        if following[:1] in ("s", "t", "m", "d"):
            marked[at] = SHORT
        elif following in ("re", "ve", "ll"):
            marked[at] = LONG
    state = _scan(steps[marked], compose) & 3  # every scan starts FRESH
    before = np.concatenate(([np.uint8(FRESH)], state[:-1]))
    opens = (marked >= SHORT) & (before == FRESH)
    inside = (before == ONE_MORE) | (before == TWO_MORE)
    ended = np.concatenate(([False], inside[:-1] & (state[:-1] == FRESH)))
    white = (kind == SPACE) | (kind == BREAK)
    was = np.concatenate(([np.uint8(BREAK)], kind[:-1]))
    was_white = (was == SPACE) | (was == BREAK)
    ahead_white = np.concatenate((white[1:], [True]))
    last = np.zeros(n, bool)  # the line break after each text; white space before it runs to the end
    last[first[1:] - 1] = True
    last[-1] = True
    ahead_white |= np.concatenate((last[1:], [True]))
    starts = np.where(
        white,
        ~was_white | ~ahead_white,  # a run of white space, and its last character before a word
        np.where(was_white, was != SPACE, (was != kind) | opens | ended) & ~inside,
    )
    starts[first[first < n]] = True
    starts |= last
    return np.flatnonzero(starts)


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the neighbours of lowest rank, leftmost first, until no pair is in the vocabulary."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    end = list(range(1, n + 1))  # end[i]: where the part starting at i ends; 0 once merged away
    start = list(range(-1, n))  # start[i]: where the part before i starts
    heap = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(n - 1) if piece[i : i + 2] in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if not middle or middle >= n or end[middle] != stop:
            continue
        end[i], end[middle] = stop, 0
        if stop < n:
            start[stop] = i
            if (rank := ranks.get(piece[i : end[stop]])) is not None:
                heapq.heappush(heap, (rank, i, end[stop]))
        if i and (rank := ranks.get(piece[start[i] : stop])) is not None:
            heapq.heappush(heap, (rank, start[i], stop))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : end[i]]])
        i = end[i]
    return ids


class TokenBytes:
    """The bytes of every token in a row, and where each token starts; enough for decoding."""

    def __init__(self, ranks: dict[bytes, int]):
        size = max(ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.fromiter(map(len, tokens), np.int64, size)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.text = np.frombuffer(b"".join(tokens), np.uint8)


class Vocabulary(TokenBytes):
    """Token bytes, and the merged token of every pair of neighbours that forms one."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__(ranks)
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {
            ranks[token[:cut]] << 32 | ranks[token[cut:]]: rank
            for token, rank in ranks.items() for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[key] for key in self.keys.tolist()], np.int64)
        self.seen: dict[bytes, list[int]] = {}

    def pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged token of each pair; ``NO_TOKEN`` where the two don't merge."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.merged[at], NO_TOKEN)


def _merge_equal_lengths(pieces: list[bytes], vocabulary: Vocabulary) -> list[list[int]]:
    """`merge_pairs` for many slices of one length at once: each round merges one pair in every row."""
    ids = vocabulary.bytes[np.frombuffer(b"".join(pieces), np.uint8)].reshape(len(pieces), -1)
    rank = vocabulary.pair(ids[:, :-1], ids[:, 1:])
    rows = np.arange(len(pieces))
    out: list[list[int]] = [[]] * len(pieces)
    while True:
        low = rank.argmin(axis=1) if rank.shape[1] else None
        going = rank[np.arange(len(rows)), low] < NO_TOKEN if rank.shape[1] else np.zeros(len(rows), bool)
        for row, done in zip(rows[~going].tolist(), ids[~going].tolist()):
            out[row] = done
        if not going.any():
            return out
        rows, ids, rank, low = rows[going], ids[going], rank[going], low[going]
        line = np.arange(len(rows))
        ids[line, low] = rank[line, low]
        keep = np.arange(ids.shape[1])[None, :] != (low + 1)[:, None]
        ids = ids[keep].reshape(len(rows), -1)
        rank = rank[keep[:, 1:]].reshape(len(rows), -1)  # drops the merged pair itself
        left, right = np.flatnonzero(low > 0), np.flatnonzero(low < ids.shape[1] - 1)
        rank[left, low[left] - 1] = vocabulary.pair(ids[left, low[left] - 1], ids[left, low[left]])
        rank[right, low[right]] = vocabulary.pair(ids[right, low[right]], ids[right, low[right] + 1])


def merge_slices(pieces: list[bytes], vocabulary: Vocabulary) -> list[list[int]]:
    """Token ids of each slice, from the cache where it has been seen."""
    seen, ranks = vocabulary.seen, vocabulary.ranks
    if len(seen) > CACHE_SLICES:
        seen.clear()
    by_length = defaultdict(list)
    for piece in pieces:
        if piece not in seen:
            if piece in ranks:
                seen[piece] = [ranks[piece]]
            elif len(piece) > LONG_SLICE:
                seen[piece] = merge_pairs(piece, ranks)
            else:
                by_length[len(piece)].append(piece)
    for same in by_length.values():
        seen.update(zip(same, _merge_equal_lengths(same, vocabulary)))
    return [seen[piece] for piece in pieces]


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each stretch, one stretch after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def encode_texts(texts: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """All token ids of ``texts``, one text after another, and the number of ids of each text."""
    joined = "\n".join(texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    first = np.cumsum(lengths + 1) - lengths - 1
    starts = token_starts(codes, first)
    at_byte = np.zeros(len(codes) + 1, np.int32)
    np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF), out=at_byte[1:])
    cuts = np.append(at_byte[starts], at_byte[-1]).astype(np.int32)
    slices = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(cuts), pa.py_buffer(joined.encode())]
    ).dictionary_encode()
    merged = merge_slices(slices.dictionary.to_pylist(), vocabulary)
    counts = np.fromiter(map(len, merged), np.int64, len(merged))
    flat = np.fromiter(chain.from_iterable(merged), np.int32, counts.sum())
    which = slices.indices.to_numpy()
    separators = np.searchsorted(starts, first + lengths)  # the line break after each text
    own = counts[which]
    own[separators] = 0
    ids = flat[_ragged((np.cumsum(counts) - counts)[which], own)]
    ends = np.concatenate(([0], np.cumsum(own)))[separators]
    return ids, np.diff(ends, prepend=0)


def decode_ids(ids: np.ndarray, vocabulary: TokenBytes) -> np.ndarray:
    """The bytes of ``ids``, one token after another."""
    return vocabulary.text[_ragged(vocabulary.starts[ids], vocabulary.lengths[ids])]


def _chunks(batch: pa.RecordBatch, sizes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Cut a batch where it would pass ``CHUNK_BYTES``, so that the arrays over a part stay small.

    ``sizes`` has the bytes of each row. Only a single row can be larger.
    """
    ends = np.cumsum(sizes)
    start = 0
    while start < batch.num_rows:
        before = int(ends[start] - sizes[start])
        stop = max(start + 1, int(np.searchsorted(ends, before + CHUNK_BYTES, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def _lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), pa.array(values, kind))


def encode(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``token_ids`` and ``token_ends``, the byte offset where each token ends.

    Every whole text is encoded, without special tokens; a null text counts as empty and has no
    tokens. Rows are independent, so repeated rows and other columns pass through unchanged.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    others = [name for name in docs.columns if name not in (text, "token_ids", "token_ends")]
    schema = T.StructType([docs.schema[name] for name in others])
    schema = schema.add("token_ids", T.ArrayType(T.IntegerType())).add("token_ends", T.ArrayType(T.IntegerType()))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(ranks.value)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(len(others))), 0).to_numpy(zero_copy_only=False)
            for part in _chunks(batch, sizes):
                ids, counts = encode_texts([x or "" for x in part.column(len(others)).to_pylist()], vocabulary)
                ends = np.cumsum(vocabulary.lengths[ids])
                before = np.append(0, ends)[np.cumsum(counts) - counts]
                ends = ends - np.repeat(before, counts)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], _lists(ids, counts, pa.int32()), _lists(ends, counts, pa.int32())],
                    names=[*others, "token_ids", "token_ends"],
                )

    return docs.select(*others, text).mapInArrow(encoded, schema)


def decode(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for; empty for no tokens. Replaces such a column."""
    ranks = tokens.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    tokens = tokens.drop("decoded")
    names = tokens.columns
    at = names.index("token_ids"), names.index("token_ends")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = TokenBytes(ranks.value)
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch.column(at[0])), 0).to_numpy(zero_copy_only=False)
            for part in _chunks(batch, 8 * sizes):
                ids, ends = part.column(at[0]), part.column(at[1])
                counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
                stops = np.append(0, pc.list_flatten(ends).to_numpy())
                sizes = np.where(counts > 0, stops[np.cumsum(counts)], 0)
                data = decode_ids(pc.list_flatten(ids).to_numpy(), vocabulary)
                offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
                texts = pa.Array.from_buffers(
                    pa.binary(), part.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
                )
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[*names, "decoded"])

    return tokens.mapInArrow(decoded, T.StructType([*tokens.schema.fields]).add("decoded", T.BinaryType()))
