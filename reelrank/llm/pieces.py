"""SentencePiece encoding and decoding, with very long documents encoded in parallel.

A BPE vocabulary's encoding of a text is the one way to cut it into pieces so
that every two neighbours fit: encoded alone, the two together give just these
two pieces.  That makes encoding a search for the best path through a lattice of
pieces, where a step that fits weighs 0 and any other minus infinity.

Very long documents are split into chunks.  For each chunk a task finds which
pieces over its left edge lead to which pieces over its right edge: a transfer
matrix of such weights.  Products of these matrices, in any grouping, give the
piece over every edge, and then each chunk is traced back on its own.  All other
documents are encoded whole.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property, lru_cache, reduce
from itertools import accumulate
from operator import or_

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelrank.llm.parts import PartEncoder, span_text
from reelrank.llm.texts import stored

#: Longer texts are encoded in chunks of CHUNK_CHARS.
LONG_CHARS = 65_536
CHUNK_CHARS = 16_384
_SPACE = "▁"  # how pieces write a blank
_PARTIAL, _SPECIAL = 1, 2  # ids of a part of a character, and those that stand for no text of their own

Span = tuple[int, int]
Matrix = dict[Span, frozenset[Span]]


@lru_cache(maxsize=2)
def encoder(model: bytes) -> "PieceEncoder":
    """One encoder per model and worker, so that known words outlive a batch."""
    return PieceEncoder(model)


class PieceEncoder(PartEncoder):
    """Encodes whole texts as the library does, word by word: no piece joins a character with a blank after it."""

    def __init__(self, model: bytes) -> None:
        super().__init__()
        self.library = SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        special = lambda i: any(kind(i) for kind in (self.library.is_control, self.library.is_unknown, self.library.is_byte, self.library.is_unused))
        self.pieces = {self.library.id_to_piece(i): i for i in range(size) if not special(i)}
        self.longest = max(map(len, self.pieces))
        probe = "  a\tb\n ﬁ Á "
        if self.library.normalize(probe) != _SPACE + probe.replace(" ", _SPACE) or any(_SPACE in p.lstrip(_SPACE) for p in self.pieces):
            raise ValueError("only models that keep texts as they are and part them at blanks are supported")
        self.fitting: dict[tuple[str, str], bool] = {}

    def plain(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, dtype="<u4") for ids in self.library.encode(texts, num_threads=1)]

    def parted(self, points: np.ndarray) -> np.ndarray:
        blank = (points == 32) | (points == ord(_SPACE))
        return blank[1:] & ~blank[:-1]

    def unsplit(self, points: np.ndarray, offsets: np.ndarray) -> set[int]:
        """Texts that begin with a blank: the library puts another one before them."""
        return set(np.flatnonzero(np.isin(points[offsets[:-1]], [32, ord(_SPACE)])).tolist())

    def encoded_parts(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = starts + np.isin(points[starts], [32, ord(_SPACE)])  # the library adds this blank itself
        ids = self.library.encode([span_text(points, a, b) for a, b in zip(starts.tolist(), ends.tolist())], num_threads=1)
        ids = [own or self.ids_of(_SPACE) for own in ids]
        sizes = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        return np.array([i for own in ids for i in own], dtype="<u4"), np.cumsum(sizes) - sizes, sizes

    @cached_property
    def spellings(self) -> tuple[pa.Array, np.ndarray]:
        """The bytes that each id stands for, and what to mind about it.

        The pieces come twice: the second time without the blank before them, as
        they stand at the start of a text.  One more entry is for ids that the
        vocabulary lacks.
        """
        library, size = self.library, self.library.get_piece_size()
        is_byte = [library.is_byte(i) for i in range(size)]
        own = [bytes([int(p[1:-1], 16)]) if byte else p.replace(_SPACE, " ").encode() for p, byte in zip(map(library.id_to_piece, range(size)), is_byte)]
        first = [p if byte else p.removeprefix(b" ") for p, byte in zip(own, is_byte)]
        minded = [_PARTIAL if byte and p >= b"\x80" else _SPECIAL if library.is_control(i) or library.is_unknown(i) else 0
                  for i, (p, byte) in enumerate(zip(own, is_byte))]
        return pa.array([*own, *first, b""], pa.binary()), np.array([*minded, *minded, _SPECIAL], dtype=np.uint8)

    def decoded(self, arrays: pa.Array) -> pa.Array:
        """The text of each array of ids, as the library gives it; empty for null.

        The pieces of all texts are joined at once.  The library itself decodes
        texts with special ids, or with bytes that are no valid characters.
        """
        spellings, minded = self.spellings
        sizes = pc.fill_null(pc.list_value_length(arrays), 0).to_numpy()
        bounds = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
        ids = pc.fill_null(arrays.flatten(), -1).to_numpy().astype(np.int32)
        n_pieces = len(spellings) // 2
        ids[(ids < 0) | (ids >= n_pieces)] = 2 * n_pieces
        starts = bounds[:-1][sizes > 0]
        ids[starts] = np.minimum(ids[starts] + n_pieces, 2 * n_pieces)

        joined = spellings.take(pa.array(ids))
        ends = np.frombuffer(joined.buffers()[1], dtype=np.int32)[:len(ids) + 1] if len(ids) else np.zeros(1, dtype=np.int32)
        texts = pa.Array.from_buffers(pa.string(), len(arrays), [None, pa.py_buffer(ends[bounds]), joined.buffers()[2] or pa.py_buffer(b"")])
        marked = np.flatnonzero(minded[ids])
        rows = np.searchsorted(bounds, marked, side="right") - 1
        special = set(rows[minded[ids[marked]] == _SPECIAL].tolist())
        own = {i: self.library.decode(arrays[i].as_py()) for i in np.unique(rows).tolist() if i in special or not _is_text(texts[i])}
        if not own:
            return texts
        return pc.replace_with_mask(texts, pa.array(np.isin(np.arange(len(arrays)), list(own))), pa.array(own.values(), pa.string()))

    def ids_of(self, piece: str) -> list[int]:
        """The id of a piece, or those of its bytes when the vocabulary lacks it."""
        known = self.pieces.get(piece)
        return [known] if known is not None else [self.library.piece_to_id(f"<0x{b:02X}>") for b in piece.encode()]

    def fits(self, left: str, right: str) -> bool:
        """Do two neighbouring pieces stay as they are when they are encoded together?"""
        if left not in self.pieces or right not in self.pieces:
            return True  # characters without a piece join nothing
        found = self.fitting.get((left, right))
        if found is None:
            if len(self.fitting) > 200_000:
                self.fitting.clear()
            # The newline, which joins nothing, keeps the library's own blank apart.
            ids = self.library.encode("\n" + (left + right).replace(_SPACE, " "))
            found = self.fitting[left, right] = ids[-2:] == [self.pieces[left], self.pieces[right]] and len(ids) == 4
        return found

    def from_place(self, text: str, place: int) -> Iterator[int]:
        """Where the pieces that begin at ``place`` end."""
        for stop in range(place + 1, min(place + self.longest, len(text)) + 1):
            if stop == place + 1 or text[place:stop] in self.pieces:
                yield stop

    def over_edge(self, text: str, edge: int) -> list[Span]:
        """The pieces that hold the character before ``edge``; at the start of a text, an empty one."""
        return [(a, b) for a in range(max(0, edge - self.longest), edge) for b in self.from_place(text, a) if b >= edge] if edge else [(0, 0)]

    def transfer(self, text: str, start: int, stop: int) -> Matrix:
        """For every piece over ``start``, the pieces over ``stop`` that fitting steps lead to."""
        entries = self.over_edge(text, start)
        alive: dict[int, dict[int, int]] = defaultdict(dict)  # end and begin of a piece: the entries it is reached from
        for i, (a, b) in enumerate(entries):
            alive[b][a] = 1 << i
        reached = self._walk(text, start, stop, alive)
        return {entry: frozenset(s for s, mask in reached.items() if mask >> i & 1) for i, entry in enumerate(entries)
                if any(mask >> i & 1 for mask in reached.values())}

    def trace(self, text: str, start: int, stop: int, entry: Span, exit: Span) -> list[int]:
        """The ids of the pieces after ``entry`` up to ``exit``."""
        before: dict[Span, Span] = {}
        alive: dict[int, dict[int, int]] = defaultdict(dict)
        alive[entry[1]][entry[0]] = 1
        self._walk(text, start, stop, alive, before)
        spans = []
        while exit != entry:
            spans.append(exit)
            exit = before[exit]
        return [i for a, b in reversed(spans) for i in self.ids_of(text[a:b])]

    def _walk(self, text: str, start: int, stop: int, alive: dict[int, dict[int, int]], before: dict[Span, Span] | None = None) -> dict[Span, int]:
        """Follow fitting steps from the pieces ``alive`` to those over ``stop``; a bit mask says from which entries each is reached."""
        exits = {(a, b): mask for b, own in alive.items() if b >= stop for a, mask in own.items()}
        for place in range(start, stop):
            here = alive.pop(place, None)
            if not here:
                continue
            lefts = [(a, text[a:place], mask) for a, mask in here.items()]
            for end in self.from_place(text, place):
                right = text[place:end]
                fitting = [(a, mask) for a, left, mask in lefts if not left or self.fits(left, right)]
                if fitting:
                    if before is not None:
                        before[place, end] = (fitting[0][0], place)
                    mask = reduce(or_, (m for _, m in fitting))
                    if end >= stop:
                        exits[place, end] = mask
                    else:
                        alive[end][place] = mask
        return exits


def _is_text(value: pa.StringScalar) -> bool:
    try:
        value.as_buffer().to_pybytes().decode()
    except UnicodeDecodeError:
        return False
    return True


def product(left: Matrix, right: Matrix) -> Matrix:
    """Transfer matrix of two neighbouring chunks."""
    joined = {entry: frozenset().union(*(right.get(middle, ()) for middle in exits)) for entry, exits in left.items()}
    return {entry: exits for entry, exits in joined.items() if exits}


def edge_pieces(matrices: list[Matrix], length: int) -> list[Span]:
    """The piece over the left edge of every chunk, and the last piece: the only path that ends with the text."""
    reached = list(accumulate(matrices, product))
    path = [next(s for s in reached[-1][0, 0] if s[1] == length)]
    for i in range(len(matrices) - 1, 0, -1):
        path.append(next(s for s in reached[i - 1][0, 0] if path[-1] in matrices[i].get(s, ())))
    return [(0, 0), *reversed(path)]


def encode_column(text: Column | str, model: bytes) -> Column:
    """The ids of each whole text; none for null."""

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        ids = list(encoder(model)(texts))
        sizes = np.cumsum([0, *map(len, ids)])
        flat = np.concatenate([np.zeros(0, dtype="<u4"), *ids]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(flat))

    return encoded(text)


def decode_column(ids: Column | str, model: bytes) -> Column:
    """The text that each array of ids stands for; empty for null."""

    @F.arrow_udf("string")
    def decoded(arrays: pa.Array) -> pa.Array:
        return encoder(model).decoded(arrays)

    return decoded(ids)


_SPAN = "struct<a:int,b:int>"


def _encode_long(texts: DataFrame, model: bytes, chunk_chars: int) -> DataFrame:
    """``of`` and ``ids`` for the different long texts in columns ``of`` and ``text``."""
    reach = encoder(model).longest
    size = F.length("text") + 1  # the library puts a blank before the text
    n_chunks = F.ceil(size / chunk_chars).cast("int")
    # Each chunk carries the characters that pieces over its edges may reach.
    begin = F.greatest(F.lit(0), F.col("chunk") * chunk_chars - reach)
    chunks = stored(texts.select("of", F.concat(F.lit(_SPACE), F.replace("text", F.lit(" "), F.lit(_SPACE))).alias("text"),
                                 n_chunks.alias("n"), size.alias("size"), F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("chunk")).select(
        "of", "chunk", "size", begin.alias("begin"), F.substring(F.col("text"), begin + 1, F.lit(chunk_chars + 2 * reach)).alias("text")),
        "chunks").repartition(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), "of", "chunk")

    def edges(chunk: int, size: int, begin: int) -> tuple[int, int]:
        return chunk * chunk_chars - begin, min(size, (chunk + 1) * chunk_chars) - begin

    def transfers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(r.of, r.chunk, r.size, [((a + r.begin, b + r.begin), (c + r.begin, d + r.begin))
                                 for (a, b), exits in encoder(model).transfer(r.text, *edges(r.chunk, r.size, r.begin)).items() for c, d in exits])
                                for r in batch.itertuples()],
                               columns=["of", "chunk", "size", "steps"])

    def scan(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("chunk")
        matrices = []
        for steps in own["steps"]:
            exits: dict[Span, set[Span]] = defaultdict(set)
            for step in steps:
                exits[step["entry"]["a"], step["entry"]["b"]].add((step["exit"]["a"], step["exit"]["b"]))
            matrices.append({entry: frozenset(found) for entry, found in exits.items()})
        path = edge_pieces(matrices, int(own["size"].iloc[0]))
        return pd.DataFrame({"of": own["of"], "chunk": own["chunk"], "a": [p[0] for p in path[:-1]], "b": [p[1] for p in path[:-1]],
                             "c": [p[0] for p in path[1:]], "d": [p[1] for p in path[1:]]})

    def traced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(r.of, r.chunk, encoder(model).trace(r.text, *edges(r.chunk, r.size, r.begin), (r.a - r.begin, r.b - r.begin),
                                                                     (r.c - r.begin, r.d - r.begin))) for r in batch.itertuples()],
                               columns=["of", "chunk", "ids"])

    matrices = chunks.mapInPandas(transfers, f"of binary, chunk int, size int, steps array<struct<entry:{_SPAN},exit:{_SPAN}>>")
    path = matrices.groupBy("of").applyInPandas(scan, "of binary, chunk int, a int, b int, c int, d int")
    ids = chunks.join(path, ["of", "chunk"]).mapInPandas(traced, "of binary, chunk int, ids array<int>")
    return ids.groupBy("of").agg(F.array_sort(F.collect_list(F.struct("chunk", "ids"))).alias("parts")).select(
        "of", F.flatten("parts.ids").alias("ids"))


def encode(docs: DataFrame, model: bytes, text_col: str = "text", result: str = "pieces", long_chars: int = LONG_CHARS,
           chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Add column ``result``, or replace it: the ids that the library gives for each whole text (null: none).

    Texts of more than ``long_chars`` characters are encoded in chunks that run
    on different tasks; equal ones once.
    """
    text, docs = F.col(text_col), docs.drop(result)
    is_long = F.coalesce(F.length(text) > long_chars, F.lit(False))
    short = docs.where(~is_long).withColumn(result, encode_column(text, model))
    of, row = F.unhex(F.md5(text)).alias("of"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    long = docs.where(is_long)
    found = _encode_long(long.select(of, text.alias("text")).dropDuplicates(["of"]), model, chunk_chars)
    return short.unionByName(long.select(of, row).join(found, "of").select("row.*", F.col("ids").alias(result)))
