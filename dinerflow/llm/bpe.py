"""Byte-pair encoding and decoding of text columns with a published byte-level vocabulary.

Each task works on the distinct pieces (words with their leading space, numbers, runs of
signs) of its texts.  An index maps every mergeable pair of symbols to all its positions
in those pieces; the active ranks are applied in ascending order, each to all positions at
once, and only the lists of the pairs next to a merge are updated.  A document's ids are
then the ids of its pieces in order.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerflow.tables import read_table

OTHER, LETTER, NUMBER, SPACE, END = range(5)

# Characters of text split at a time, and distinct pieces remembered between batches: both
# only bound a task's memory.
SPLIT_CHARS = 2_000_000
REMEMBERED_PIECES = 300_000


@cache
def character_classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or other."""
    classes = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        kind = unicodedata.category(chr(code))[0]
        if kind == "L":
            classes[code] = LETTER
        elif kind == "N":
            classes[code] = NUMBER
        elif kind == "Z":
            classes[code] = SPACE
    classes[[9, 10, 11, 12, 13, 0x85]] = SPACE
    return classes


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file: printable
    Latin-1 characters stand for themselves, the others for code points from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Vocabulary:
    """Tokens, merge ranks and special tokens of a byte-level vocabulary file (JSON)."""

    def __init__(self, content: str):
        spec = json.loads(content)
        tokens, to_byte = spec["model"]["vocab"], byte_characters()
        self.specials = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        size = max([*tokens.values(), *self.specials.values()]) + 1
        self.bytes_of = [b""] * size
        for token, i in tokens.items():
            self.bytes_of[i] = bytes(to_byte[c] for c in token)
        for token, i in self.specials.items():
            self.bytes_of[i] = token.encode()
        self.size = size
        self.of_byte = np.zeros(256, np.int64)
        for c, b in to_byte.items():
            self.of_byte[b] = tokens[c]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.left = np.array([tokens[a] for a, _ in merges], np.int64)
        self.right = np.array([tokens[b] for _, b in merges], np.int64)
        self.merged = np.array([tokens[a + b] for a, b in merges], np.int64)
        keys = self.left * size + self.right
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of symbols; -1 where the pair never merges."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], -1)


class PairIndex:
    """All positions of every mergeable pair in a set of pieces."""

    def __init__(self, vocabulary: Vocabulary, pieces: list[bytes]):
        self.vocabulary = vocabulary
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        self.ends = np.cumsum(lengths)
        n = int(self.ends[-1]) if len(pieces) else 0
        self.symbols = vocabulary.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        self.following = np.arange(1, n + 1, dtype=np.int32)
        self.previous = np.arange(-1, n - 1, dtype=np.int32)
        self.following[self.ends - 1] = -1
        self.previous[self.ends - lengths] = -1
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []
        self.add(np.flatnonzero(self.following >= 0))

    def add(self, at: np.ndarray) -> None:
        """Enter the pairs that begin at these positions."""
        ranks = self.vocabulary.ranks(self.symbols[at], self.symbols[self.following[at]])
        at, ranks = at[ranks >= 0].astype(np.int32), ranks[ranks >= 0]
        if not len(at):
            return
        order = np.argsort(ranks, kind="stable")
        at, ranks = at[order], ranks[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        starts = [0, *cuts.tolist(), len(at)]
        for a, b in zip(starts, starts[1:]):
            rank = int(ranks[a])
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.active, rank)
            self.positions[rank].append(at[a:b])

    def merge(self) -> None:
        """Apply the active ranks in ascending order until no pair is left to merge."""
        v = self.vocabulary
        while self.active:
            rank = heapq.heappop(self.active)
            lists = self.positions.pop(rank)
            at = np.unique(np.concatenate(lists)) if len(lists) > 1 else lists[0]
            left, right = v.left[rank], v.right[rank]
            # An earlier merge may have taken either symbol of a listed pair.
            after = self.following[at]
            live = (after >= 0) & (self.symbols[at] == left)
            live[live] = self.symbols[after[live]] == right
            at = at[live]
            if left == right and len(at) > 1:
                at = self.without_overlaps(np.sort(at))
            if not len(at):
                continue
            taken = self.following[at]
            beyond = self.following[taken]
            self.symbols[at] = v.merged[rank]
            self.symbols[taken] = -1
            self.following[at] = beyond
            has_next = beyond >= 0
            self.previous[beyond[has_next]] = at[has_next]
            before = self.previous[at]
            self.add(np.concatenate([before[before >= 0], at[has_next]]))

    def without_overlaps(self, at: np.ndarray) -> np.ndarray:
        """Of runs such as "aaaa", the pairs that a scan from the left would merge."""
        kept, taken = [], -1
        for p, q in zip(at.tolist(), self.following[at].tolist()):
            if p != taken:
                kept.append(p)
                taken = q
        return np.array(kept, np.int32)

    def ids(self) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all pieces one after another, end of each piece's ids)."""
        alive = self.symbols >= 0
        return self.symbols[alive].astype(np.int32), np.cumsum(alive)[self.ends - 1]


def piece_starts(codes: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where the pieces of a text begin, as the published split pattern of byte-level
    vocabularies cuts it.  `classes` holds END between two texts.

    Runs of letters, of numbers and of other signs are pieces and take one space before
    them along; the rest of a run of white space is a piece; 's 't 're 've 'm 'll 'd are
    pieces where they don't follow a space or another sign.
    """
    n = len(codes)
    starts = np.ones(n, bool)
    starts[1:] = classes[1:] != classes[:-1]
    last_space = np.flatnonzero((classes[:-1] == SPACE) & (classes[1:] != SPACE) & (classes[1:] != END))
    starts[last_space] = True
    starts[last_space + 1] = codes[last_space] != 32
    quotes = np.flatnonzero((codes[:-1] == ord("'")) & starts[:-1] & (classes[1:] == LETTER))
    if len(quotes):
        one = codes[quotes + 1]
        two = codes[np.minimum(quotes + 2, n - 1)]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(quotes), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        starts[quotes[short | long] + 1] = False
        for rows, width in ((quotes[short], 2), (quotes[long], 3)):
            rows = rows + width
            starts[rows[rows < n]] = True
    return starts


class _Numbered(dict):
    """Numbers keys in the order of their first use."""

    def __missing__(self, key: str) -> int:
        self[key] = n = len(self)
        return n


def _gather(flat: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """flat[begin:begin + length] of every entry, one after another."""
    ends = np.cumsum(length)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(begin - (ends - length), length) + np.arange(total)]


class Encoder:
    """Encodes batches of texts; remembers the ids of pieces it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        self.numbers = _Numbered()
        self.flat = np.zeros(0, np.int32)
        self.ends = np.zeros(0, np.int64)

    def segments(self, text: str) -> list[tuple[str, int]]:
        """The text cut at special tokens: (text before, the special's id or -1 at the end)."""
        out, at = [], 0
        while True:
            found = min(((p, -len(s), s) for s in self.vocabulary.specials if (p := text.find(s, at)) >= 0),
                        default=None)
            if found is None:
                return [*out, (text[at:], -1)]
            out.append((text[at:found[0]], self.vocabulary.specials[found[2]]))
            at = found[0] + len(found[2])

    def split(self, parts: list[tuple[str, int]]) -> tuple[np.ndarray, np.ndarray]:
        """(piece number at each place, places that close a part)."""
        joined = "\0".join([p for p, _ in parts] + [""])
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        classes = character_classes()[codes]
        closing = np.cumsum([len(p) + 1 for p, _ in parts]) - 1
        classes[closing] = END
        starts = piece_starts(codes, classes)
        starts[closing] = True
        starts[(closing + 1)[:-1]] = True
        at = np.flatnonzero(starts)
        bounds = at.tolist()
        places = np.searchsorted(at, closing)
        pieces = [joined[a:b] for a, b in zip(bounds, [*bounds[1:], len(joined)])]
        return np.fromiter(map(self.numbers.__getitem__, pieces), np.int64, len(pieces)), places

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """The ids of every text; a null text gives an empty list."""
        if len(self.numbers) > REMEMBERED_PIECES:
            self.forget()
        chunks, parts, size, counts = [], [], 0, []
        for text in texts:
            own = self.segments(text or "")
            counts.append(len(own))
            parts += own
            size += len(text or "")
            if size > SPLIT_CHARS:
                chunks.append((parts, *self.split(parts)))
                parts, size = [], 0
        if parts:
            chunks.append((parts, *self.split(parts)))
        self.learn()
        begins = np.concatenate([[0], self.ends[:-1]]) if len(self.ends) else self.ends
        lengths = self.ends - begins
        out, part_sizes = [], []
        for parts, numbers, places in chunks:
            special = np.array([s for _, s in parts], np.int64)
            length = lengths[numbers]
            length[places] = special >= 0
            begin = begins[numbers]
            # Special ids stand behind the pieces' ids for the gathering.
            begin[places] = len(self.flat) + np.maximum(special, 0)
            source = np.concatenate([self.flat, np.arange(self.vocabulary.size, dtype=np.int32)])
            out.append(_gather(source, begin, length))
            ends = np.cumsum(length)[places]
            part_sizes.append(np.diff(ends, prepend=0))
        sizes = np.concatenate(part_sizes) if part_sizes else np.zeros(0, np.int64)
        per_part = np.concatenate([[0], np.cumsum(sizes)])
        offsets = per_part[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)]).astype(np.int64)]
        values = np.concatenate(out) if out else np.zeros(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))

    def learn(self) -> None:
        """Encode the pieces that were new in this batch."""
        known = len(self.ends)
        if len(self.numbers) == known:
            return
        new = [p.encode() for p in list(self.numbers)[known:]]
        index = PairIndex(self.vocabulary, new)
        index.merge()
        flat, ends = index.ids()
        self.ends = np.concatenate([self.ends, ends + len(self.flat)])
        self.flat = np.concatenate([self.flat, flat])


def decode_ids(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.Array:
    """The text of every list of ids, special tokens included; bytes that are no valid
    UTF-8 become U+FFFD.  A null list gives an empty text; null or unknown ids give nothing."""
    blob = np.frombuffer(b"".join(vocabulary.bytes_of), np.uint8)
    length = np.fromiter(map(len, vocabulary.bytes_of), np.int64, vocabulary.size)
    begin = np.cumsum(length) - length
    ids = ids.fill_null([]) if ids.null_count else ids
    out = []
    offsets = ids.offsets.to_numpy()
    flat = ids.values.fill_null(-1).to_numpy(zero_copy_only=False)
    row = 0
    while row < len(ids):
        # As many rows at a time as hold a bounded number of ids.
        upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SPLIT_CHARS // 4, "right")) - 1)
        own = flat[offsets[row]:offsets[upto]]
        valid = (own >= 0) & (own < vocabulary.size)
        own = np.where(valid, own, 0)
        size = np.where(valid, length[own], 0)
        data = _gather(blob, begin[own], size).tobytes()
        at = np.concatenate([[0], np.cumsum(size)])[offsets[row:upto + 1] - offsets[row]].tolist()
        out += [data[a:b].decode("utf-8", "replace") for a, b in zip(at, at[1:])]
        row = upto
    return pa.array(out, pa.string())


def _coders(spark: SparkSession, vocabulary_file: str) -> tuple[Callable, Callable]:
    """Column functions that encode text and decode ids.  The vocabulary file (a few MB) is
    read once here and sent to the executors."""
    with open(vocabulary_file, encoding="utf-8") as f:
        content = spark.sparkContext.broadcast(f.read())
    state: dict[str, object] = {}

    def vocabulary() -> Vocabulary:
        if "vocabulary" not in state:
            state["vocabulary"] = Vocabulary(content.value)
        return state["vocabulary"]

    @F.arrow_udf("array<int>")
    def encode(text: pa.Array) -> pa.Array:
        if "encoder" not in state:
            state["encoder"] = Encoder(vocabulary())
        return state["encoder"].encode(text.to_pylist())

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return decode_ids(vocabulary(), ids)

    return encode, decode


def encode_text(docs: DataFrame, vocabulary_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """`docs` with the token ids of column `text` in column `ids` (replaced if present).

    Whole texts are encoded; a special token's string in a text gives its id; null gives
    an empty list.
    """
    encode, _ = _coders(docs.sparkSession, vocabulary_file)
    return docs.withColumn(ids, encode(F.col(text)))


def decode_tokens(docs: DataFrame, vocabulary_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """`docs` with the text of the ids in column `ids`, special tokens included."""
    _, decode = _coders(docs.sparkSession, vocabulary_file)
    return docs.withColumn(text, decode(F.col(ids)))


def encoded_documents(spark: SparkSession, tables_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Per document: its number of tokens and digests of its ids and of their decoded text."""
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode_text(docs, path).select("doc_id", "ids")
    return decode_tokens(encoded, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
