"""Groups of spelling variants: words one edit apart, led to their most frequent form.

One edit changes the letter counts of a word little: at most one letter more and one less.
A k-d tree over these counts cuts the words into cells; a word visits only the cells whose
box holds counts that near, among words of its own length or one letter longer.  Inside a
cell a finer tree does the same, and the order of the letters decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerflow.plans.tables import durable

LETTERS = 64  # letters are counted by their code point modulo this, which brings no counts apart
CELL = 100_000  # letters of the words in a cell, about
LEAF = 64  # words of a leaf inside a cell, at most, if their counts differ
SAMPLE = 200_000  # words that the cells are learned from, at most
PAIRS = 50_000  # pairs that are compared at a time
FREQUENT = 10  # a form is at least this many times as frequent as its variant
LEAST = 7  # letters of a word, at least


def lower_latin(word: str) -> Column:
    """A word with A-Z lower-cased, and no other letter."""
    ascii_only = F.octet_length(word) == F.length(word)
    return F.when(ascii_only, F.lower(word)).otherwise(
        F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def word_runs(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = (), least: int = LEAST) -> DataFrame:
    """(columns `keep`, word): every run of at least `least` letters of A-Z, a-z and U+00C0 to
    U+00FF in the texts, with A-Z lower-cased.  Null texts have none."""
    runs = F.regexp_extract_all(text, F.lit(rf"[A-Za-z\x{{C0}}-\x{{FF}}]{{{least},}}"), F.lit(0))
    return docs.select(*keep, F.explode(runs).alias("word")).withColumn("word", lower_latin("word"))


def letter_counts(words: list[str]) -> np.ndarray:
    """Words by letters, and the words' lengths as last column."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    cell = np.repeat(np.arange(len(words)) * LETTERS, sizes) + codes % LETTERS
    return np.column_stack([np.bincount(cell, minlength=len(words) * LETTERS).reshape(-1, LETTERS), sizes]).astype(np.int32)


class LetterTree:
    """A k-d tree over letter counts.  Nodes are (column, highest count on the left, left
    node, right node), or None for a leaf."""

    def __init__(self, counts: np.ndarray, leaf: int):
        self.nodes: list[tuple[int, int, int, int] | None] = [None]
        work = [(0, np.arange(len(counts)))]
        while work:
            at, rows = work.pop()
            own = counts[rows]
            column = int(own.var(0).argmax()) if len(rows) > leaf else 0
            low, high = (own[:, column].min(), own[:, column].max()) if len(rows) > leaf else (0, 0)
            if low == high:
                continue
            cut = int(min(np.median(own[:, column]), high - 1))
            left = own[:, column] <= cut
            self.nodes[at] = (column, cut, len(self.nodes), len(self.nodes) + 1)
            work += [(len(self.nodes), rows[left]), (len(self.nodes) + 1, rows[~left])]
            self.nodes += [None, None]

    def place(self, counts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(leaf, rows of `counts` that lie in it)."""
        work = [(0, np.arange(len(counts)))]
        while work:
            at, rows = work.pop()
            if self.nodes[at] is None:
                yield at, rows
                continue
            column, cut, left, right = self.nodes[at]
            below = counts[rows, column] <= cut
            work += [(left, rows[below]), (right, rows[~below])] if len(rows) else []

    def reach(self, counts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(leaf, rows of `counts` with a possible partner in it): one of the same length or one
        longer, with at most one letter more and one less."""
        none = np.zeros(len(counts), np.int32)
        work = [(0, np.arange(len(counts)), none, none, {})]
        while work:
            at, rows, more, less, box = work.pop()
            if not len(rows):
                continue
            if self.nodes[at] is None:
                yield at, rows
                continue
            column, cut, left, right = self.nodes[at]
            own = counts[rows, column]
            low, high = box.get(column, (0, 1 << 30))
            if column == LETTERS:
                # Of words on the right, one of length `cut` meets longer ones only; these lack none
                # of its letters, so it has used up what it may miss.
                less_right = less + (own == cut)
                short, long = own <= cut, (own >= cut) & (less_right <= 1)
                work += [(left, rows[short], more[short], less[short], box), (right, rows[long], more[long], less_right[long], box)]
                continue
            # Distances to the halves replace the distance to the whole box in this column.
            less_left = less + np.maximum(own - cut, 0) - np.maximum(own - high, 0)
            more_right = more + np.maximum(cut + 1 - own, 0) - np.maximum(low - own, 0)
            a, b = less_left <= 1, more_right <= 1
            work += [(left, rows[a], more[a], less_left[a], box | {column: (low, cut)}),
                     (right, rows[b], more_right[b], less[b], box | {column: (cut + 1, high)})]


def _signatures(counts: np.ndarray) -> np.ndarray:
    """64 bits for each word: one for the first of a letter, one for its second and so on.
    Counts that are n apart differ in at most n bits."""
    bits = np.zeros((len(counts), 64), bool)
    for k in range(min(int(counts[:, :LETTERS].max(initial=0)), 64)):
        row, letter = np.nonzero(counts[:, :LETTERS] > k)
        bits[row, (letter + 26 * k) % 64] = True
    return np.packbits(bits, axis=1).view(np.uint64)[:, 0]


def _one_edit(short: np.ndarray, long: np.ndarray, extra: int) -> np.ndarray:
    """Whether the words of each pair of rows, of equal length or with one letter `extra` in
    the second, differ by exactly one edit."""
    if not extra:
        return (short != long).sum(1) == 1
    size = short.shape[1]
    ahead, behind = short != long[:, :-1], short != long[:, 1:]
    first = np.where(ahead.any(1), ahead.argmax(1), size)
    last = np.where(behind.any(1), size - 1 - behind[:, ::-1].argmax(1), -1)
    return last < first


def _codes(words: list[str], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(code points of all words, where each word starts)."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), np.cumsum(sizes) - sizes


class Cell:
    """The words of a cell, ready to be compared with visiting words."""

    def __init__(self, words: list[str], n: list[int]):
        self.words, self.n = np.array(words, object), np.array(n, np.int64)
        counts = letter_counts(words)
        self.sizes, self.signatures = counts[:, LETTERS], _signatures(counts)
        self.codes, self.starts = _codes(words, self.sizes)
        self.tree = LetterTree(counts, LEAF)
        self.leaves = dict(self.tree.place(counts))

    def near(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(visiting word, word of the cell) by index: all pairs that are one edit apart."""
        counts = letter_counts(words)
        sizes, signatures = counts[:, LETTERS], _signatures(counts)
        codes, starts = _codes(words, sizes)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for leaf, visiting in self.tree.reach(counts):
            own = self.leaves[leaf]
            step = max(1, PAIRS // len(own))
            for at in range(0, len(visiting), step):
                part = visiting[at:at + step]
                apart = np.bitwise_count(signatures[part][:, None] ^ self.signatures[own])
                row, column = np.divmod(np.flatnonzero(apart <= 2), len(own))
                found.append((part[row], own[column]))
        a, b = (np.concatenate(side) for side in zip(*found))
        pair = sizes[a] * 2 + self.sizes[b] - sizes[a]  # lengths of both words in one number
        good = np.zeros(len(a), bool)
        for lengths in np.unique(pair):
            size, extra = divmod(int(lengths), 2)
            rows = np.flatnonzero((pair == lengths) & (self.sizes[b] - sizes[a] == extra))
            step = max(1, 20 * PAIRS // size)
            for some in (rows[at:at + step] for at in range(0, len(rows), step)):
                short = codes[starts[a[some]][:, None] + np.arange(size)]
                long = self.codes[self.starts[b[some]][:, None] + np.arange(size + extra)]
                good[some] = _one_edit(short, long, extra)
        return a[good], b[good]


NEAR = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form_n", pa.int64()), ("form", pa.string())])


def _best(at: np.ndarray, words: np.ndarray, partner: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Per word: its number of partners, and the most frequent one (the smallest of equals)."""
    order = np.lexsort((partner, -n, at))
    first = np.flatnonzero(np.diff(at[order], prepend=-1))
    return pa.RecordBatch.from_arrays(
        [pa.array(words[at[order[first]]], pa.string()), pa.array(np.diff(first, append=len(at)), pa.int64()),
         pa.array(n[order[first]], pa.int64()), pa.array(partner[order[first]], pa.string())], schema=NEAR)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the words that visit a cell with those that lie in it.  Rows are sorted by cell,
    its own words first; only these are held."""
    current, own, cell = None, [], None
    for batch in batches:
        keys = np.column_stack([batch["cell"].to_numpy(), batch["block"].to_numpy(), batch["visits"].to_numpy(zero_copy_only=False)])
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if current != tuple(keys[a, :2]):
                current, own, cell = tuple(keys[a, :2]), [], None
            words, n = batch["word"][a:b].to_pylist(), batch["n"][a:b].to_numpy()
            if not keys[a, 2]:
                own.append((words, n))
                continue
            if not own:
                continue
            cell = cell or Cell([w for part, _ in own for w in part], np.concatenate([k for _, k in own]))
            x, y = cell.near(words)
            words = np.array(words, object)
            yield _best(x, words, cell.words[y], cell.n[y])
            longer = cell.sizes[y] > np.fromiter(map(len, words[x]), np.int64, len(x))
            yield _best(y[longer], cell.words, words[x[longer]], n[x[longer]])


def _cells(tree):
    """Column function: the cell of a word, and the cells that it visits."""

    @F.arrow_udf("struct<own:int, visited:array<int>>")
    def cells(word: pa.Array) -> pa.Array:
        counts = letter_counts(word.to_pylist())
        own = np.zeros(len(word), np.int32)
        for leaf, rows in tree.value.place(counts):
            own[rows] = leaf
        found = [(rows, np.full(len(rows), leaf, np.int32)) for leaf, rows in tree.value.reach(counts)]
        rows, leaves = (np.concatenate(side) for side in zip(*found))
        ends = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(word)))]).astype(np.int32)
        visited = pa.ListArray.from_arrays(ends, pa.array(leaves[np.argsort(rows, kind="stable")]))
        return pa.StructArray.from_arrays([pa.array(own), visited], ["own", "visited"])

    return cells


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form_n, form) for the distinct `words` (word, n) that have another one
    exactly one inserted, deleted or replaced code point away: how many, and the most frequent
    of them with its n; of equally frequent ones the smallest.

    Cells are learned from a bounded sample; one that turns out too large is cut into blocks.
    """
    spark = words.sparkSession
    count, letters = words.agg(F.count("*"), F.coalesce(F.sum(F.length("word")), F.lit(0))).first()
    if not count:
        return spark.createDataFrame([], "word string, n_near long, form_n long, form string")
    share = F.xxhash64("word").bitwiseAND(F.lit(2**30 - 1)) / F.lit(2.0**30)
    sample = [r[0] for r in words.where(share * count < SAMPLE).select("word").collect()]
    tree = LetterTree(letter_counts(sample), max(8, len(sample) * CELL // letters))
    placed = durable(spark, words.withColumn("cells", _cells(spark.sparkContext.broadcast(tree))("word")))
    own = F.col("cells.own").alias("cell")
    # A row for each cell of the tree: fewer than words in the sample.
    blocks = F.broadcast(placed.groupBy(own).agg(F.ceil(F.sum(F.length("word")) / (4 * CELL)).cast("int").alias("blocks")))
    lying = placed.select(own, "word", "n").join(blocks, "cell").select(
        "cell", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int").alias("block"), F.lit(False).alias("visits"), "word", "n")
    visiting = placed.select(F.explode("cells.visited").alias("cell"), "word", "n").join(blocks, "cell").select(
        "cell", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("visits"), "word", "n")
    tasks = max(1, int(letters // CELL))
    met = lying.union(visiting).repartition(tasks, "cell", "block").sortWithinPartitions("cell", "block", "visits")
    found = met.mapInArrow(_compare, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.n")).alias("form_n"), "best.form")


def _roots(links: DataFrame) -> DataFrame:
    """(word, root): where the forms of `links` (word, form) lead in the end.  Each round
    doubles the steps, and n grows with every step, so there are few."""
    spark = links.sparkSession
    now = durable(spark, links.select("word", F.col("form").alias("root")))
    while True:
        on = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        nxt = durable(spark, now.join(on, "root", "left"))
        if not nxt.where("next is not null").limit(1).count():
            return now
        now = nxt.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(occurrences: DataFrame, word: str = "word", least_n: int = 2, frequent: float = FREQUENT) -> DataFrame:
    """Per distinct word with at least `least_n` rows in `occurrences`: (word, form, root, n,
    n_near, form_n).

    `form` is the most frequent word that is one edit away, if it is at least `frequent` times
    as frequent as the word itself, else null; `root` is where forms lead in the end, the word
    itself without one.  Null and empty words are left out.
    """
    spark = occurrences.sparkSession
    words = durable(spark, occurrences.where(F.length(word) > 0).groupBy(F.col(word).alias("word")).agg(
        F.count("*").alias("n")).where(F.col("n") >= least_n))
    has_form = F.col("form_n") >= frequent * F.col("n")
    known = durable(spark, words.join(near_words(words), "word", "left").select(
        "word", F.when(has_form, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(has_form, F.col("form_n")).alias("form_n")))
    return known.join(_roots(known.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def text_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """Spelling variants among the words of whole texts."""
    return spelling_variants(word_runs(docs, text))
