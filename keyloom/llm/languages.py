"""Language identification by pieces of words, summed over all ways to cut a word.

Each language has a probability for every piece of a fixed, public vocabulary.
A word's probability in a language is the sum over all its segmentations into
pieces of the product of their probabilities; a forward pass gives that sum in
one step per byte.  A text is in the language that makes its words likeliest.

The probabilities are learned by expectation maximisation: a forward and a
backward pass share every word's count out among the pieces it may consist of.
Words are counted by Spark first, so each distinct word is segmented once.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.components import checkpointed
from keyloom.llm.words import LETTERS, portions, powers

UNKNOWN = "und"
NOT_IN_WORDS = r"[^\p{L}\p{M}]+"
#: Longer words are scored in parts of this many bytes.
PART = 32
#: Texts whose words are looked up together, in bytes; the more, the fewer words are scored twice.
TEXT_AT_ONCE = 16 << 20
#: Every byte counts for this factor, so that products of small probabilities stay in range.
SCALE = 1e3
#: Share of the pieces that may be any piece of the vocabulary.
ANY_PIECE = 0.01
#: Distinct words that are segmented at the same time.
WORDS_AT_ONCE = 50_000
#: Most probabilities that a model may hold; it is sent to every task.
LARGEST_MODEL = 50_000_000


def read_pieces(spark: SparkSession, path: str) -> list[bytes]:
    """The byte strings of a rank file (base64 text and a number a line): a local file, or a URI that Spark can read."""
    if "://" in path:
        lines = [r.value for r in spark.read.text(path).collect()]
    else:
        with open(path, encoding="ascii") as file:
            lines = file.read().splitlines()
    return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


@dataclass
class Lattice:
    """All places where pieces fit into some words."""

    begin: np.ndarray     # node before the first byte of each part of a word
    finish: np.ndarray    # node after its last byte
    owner: np.ndarray     # word of each part
    size: int             # number of nodes
    start: np.ndarray     # node before each piece; pieces are sorted by how far into their part they end
    end: np.ndarray
    piece: np.ndarray
    steps: np.ndarray     # bounds of the pieces that end equally far into their parts

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Summed weights of all ways from the start of a part to each node; weights has a row per piece."""
        ways = np.zeros((self.size, *weights.shape[1:]))
        ways[self.begin] = 1
        for a, b in zip(self.steps[:-1], self.steps[1:]):
            self._add(ways, self.end[a:b], ways[self.start[a:b]] * weights[a:b])
        return ways

    def backward(self, weights: np.ndarray) -> np.ndarray:
        """Summed weights of all ways from each node to the end of its part."""
        ways = np.zeros(self.size)
        ways[self.finish] = 1
        for a, b in zip(self.steps[-2::-1], self.steps[:0:-1]):
            np.add.at(ways, self.start[a:b], ways[self.end[a:b]] * weights[a:b])
        return ways

    @staticmethod
    def _add(ways: np.ndarray, nodes: np.ndarray, values: np.ndarray) -> None:
        """Sums runs of equal nodes; a node's pieces stand together."""
        first = np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1]))
        ways[nodes[first]] = np.add.reduceat(values, first, axis=0)


class Pieces:
    """A vocabulary of byte strings that can be looked up by hash, length by length."""

    def __init__(self, pieces: list[bytes]):
        # Words come in lower case with a space before them; with single bytes every word can be cut.
        fitting = re.compile(rb" ?[^\x00-`{-\x7f]+")
        self.all = sorted({p for p in pieces if fitting.fullmatch(p)} | {bytes([b]) for b in range(256)})
        by_length: dict[int, list[int]] = {}
        for i, piece in enumerate(self.all):
            if 0 < len(piece) <= PART:
                by_length.setdefault(len(piece), []).append(i)
        self._tables = {}
        for n, numbers in sorted(by_length.items()):
            data = np.frombuffer(b"".join(self.all[i] for i in numbers), np.uint8).reshape(-1, n)
            hashes = (LETTERS[data] * powers(n)[0]).sum(axis=1, dtype=np.uint64)
            order = np.argsort(hashes)
            self._tables[n] = hashes[order], np.array(numbers, np.int32)[order]

    def lattice(self, words: pa.Array) -> Lattice:
        """Pieces of some words, each taken with a space before it, as vocabularies hold the starts of words."""
        space, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
        words = pc.binary_join_element_wise(space, words.cast(pa.large_string()), nothing)
        bounds = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
        data = np.frombuffer(words.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
        sizes = np.diff(bounds)
        parts = -(-sizes // PART)
        owner = np.repeat(np.arange(len(words)), parts)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
        at = (bounds[:-1] - bounds[0])[owner] + nth * PART
        length = np.minimum(sizes[owner] - nth * PART, PART)
        # A part of n bytes has n + 1 nodes; node numbers run ahead of bytes by one for each part before.
        part_of = np.repeat(np.arange(len(owner)), length)
        room = np.repeat(at + length, length) - np.arange(len(data))
        up, back = powers(len(data) + 1)
        total = np.concatenate([[np.uint64(0)], np.cumsum(LETTERS[data] * up[:-1])])
        starts, ends, found = [], [], []
        for n, (hashes, numbers) in self._tables.items():
            from_ = np.flatnonzero(room >= n)
            if not len(from_):
                break
            wanted = (total[from_ + n] - total[from_]) * back[from_]
            place = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
            fits = hashes[place] == wanted
            starts.append(from_[fits]), ends.append(from_[fits] + n), found.append(numbers[place[fits]])
        start, end, piece = (np.concatenate(x) for x in (starts, ends, found))
        part = part_of[start]
        depth = end - at[part]
        order = np.lexsort((end, depth))
        start, end, piece, part, depth = (x[order] for x in (start, end, piece, part, depth))
        steps = np.flatnonzero(np.append(True, depth[1:] != depth[:-1]))
        numbers = np.arange(len(owner))
        return Lattice(at + numbers, at + length + numbers, owner, len(data) + len(owner), start + part, end + part, piece,
                       np.append(steps, len(depth)))


def word_table(batch: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, pa.Array]]:
    """For portions of texts: first row, text and word number of every word, and the distinct words."""
    for at, part in portions(batch, TEXT_AT_ONCE):
        lists = pc.split_pattern_regex(pc.utf8_lower(part.cast(pa.large_string()).fill_null("")), NOT_IN_WORDS)
        sizes = np.diff(lists.offsets.to_numpy())
        coded = lists.flatten().dictionary_encode()
        text, word = np.repeat(np.arange(len(part)), sizes), coded.indices.to_numpy()
        empty = pc.index(coded.dictionary, pa.scalar("", coded.dictionary.type)).as_py()
        real = word != empty
        yield at, text[real], word[real], coded.dictionary


def count_words(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """lang, word and n, the number of times the word stands in the texts of that language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(1).dictionary_encode()
            for at, owner, word, words in word_table(batch.column(0)):
                key = langs.indices.to_numpy()[at + owner].astype(np.int64) * len(words) + word
                key, n = np.unique(key, return_counts=True)
                yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(key // len(words))), words.take(pa.array(key % len(words))).cast(pa.string()),
                                                  pa.array(n)], ["lang", "word", "n"])

    given = docs.select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang"))
    counted = given.where("text is not null and lang is not null").mapInArrow(run, "lang string, word string, n long")
    return counted.groupBy("lang", "word").agg(F.sum("n").alias("n"))


@dataclass
class LanguageModel:
    """Piece probabilities (a row per piece, a column per language) and the languages' shares of the documents."""

    langs: list[str]
    pieces: list[bytes]
    share: np.ndarray
    probability: np.ndarray

    def scorer(self):
        """A function that gives the log probabilities of an array of words, one column per language."""
        pieces = Pieces(self.pieces)
        weight = self.probability * (SCALE ** np.array([len(p) for p in pieces.all]))[:, None]

        def score(words: pa.Array) -> np.ndarray:
            found = np.zeros((len(words), len(self.langs)))
            for i in range(0, len(words), WORDS_AT_ONCE):
                part = words.slice(i, WORDS_AT_ONCE)
                lattice = pieces.lattice(part)
                ways = np.log(lattice.forward(weight[lattice.piece])[lattice.finish])
                length = lattice.finish - lattice.begin
                np.add.at(found, i + lattice.owner, ways - (length * np.log(SCALE))[:, None])
            return found

        return score


def learn_languages(docs: DataFrame, pieces: list[bytes], text: str = "text", lang: str = "lang", rounds: int = 2) -> LanguageModel:
    """Learns piece probabilities from all texts whose language is known.

    Rows with a null text or language are left out; repeated rows count each
    time.  Without any row the model knows no language.  What reaches the
    calling program is the model itself: a number per piece and language.
    """
    vocabulary = Pieces(pieces)
    known = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).groupBy(F.col(lang).cast("string").alias("lang")).agg(F.count("*").alias("n"))
    most = LARGEST_MODEL // len(vocabulary.all)
    found = known.limit(most + 1).collect()
    if len(found) > most:
        raise ValueError(f"more than {most} languages; is `{lang}` a column of languages?")
    found = sorted((r.lang, r.n) for r in found)
    langs = [name for name, _ in found]
    share = np.array([n for _, n in found], float)
    size = len(vocabulary.all)
    probability = np.full((size, len(langs)), 1 / size)
    words = checkpointed(count_words(docs, text, lang)) if langs else None
    scale = SCALE ** np.array([len(p) for p in vocabulary.all])
    for _ in range(rounds if langs else 0):
        shared = words.sparkSession.sparkContext.broadcast((probability * scale[:, None], langs, pieces))

        def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weight, langs, given = shared.value
            vocabulary, total = None, np.zeros(weight.shape)
            for batch in batches:
                vocabulary = vocabulary or Pieces(given)
                column = np.searchsorted(langs, batch.column(0).to_numpy(zero_copy_only=False))
                for i in range(0, len(batch), WORDS_AT_ONCE):
                    part = batch.slice(i, WORDS_AT_ONCE)
                    lattice = vocabulary.lattice(part.column(1))
                    in_part = np.searchsorted(lattice.begin, lattice.start, "right") - 1
                    word = lattice.owner[in_part]
                    own = weight[lattice.piece, column[i + word]]
                    ahead, behind = lattice.forward(own), lattice.backward(own)
                    times = part.column(2).to_numpy()[word] / ahead[lattice.finish][in_part]
                    amount = ahead[lattice.start] * own * behind[lattice.end] * times
                    np.add.at(total, (lattice.piece, column[i + word]), amount)
            piece, column = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(column), pa.array(total[piece, column])], ["piece", "lang", "n"])

        sums = (words.mapInArrow(expected, "piece long, lang long, n double").groupBy("piece", "lang").agg(F.sum("n").alias("n")).toPandas())
        counts = np.zeros(probability.shape)
        counts[sums["piece"], sums["lang"]] = sums["n"]
        probability = (1 - ANY_PIECE) * counts / np.maximum(counts.sum(axis=0), 1e-300) + ANY_PIECE / size
    return LanguageModel(langs, pieces, share / max(share.sum(), 1), probability)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", lang_pred: str = "lang_pred", score: str = "score") -> DataFrame:
    """Adds ``lang_pred``, the likeliest language of ``text``, and ``score``, its probability among the languages known.

    Null texts and texts without a letter get ``und`` and 0, as do all texts if
    the model knows no language.  Every word of a text counts, whatever its
    length.  Columns already named so are replaced.
    """
    from pyspark.sql import types as T
    from pyspark.sql.pandas.types import to_arrow_schema

    rest = [c for c in docs.columns if c not in (lang_pred, score)]
    given = docs.select(F.col(f"`{text}`").cast("string").alias("_scored_text"),
                        (F.col(f"`{text}`").rlike(r"\p{L}") & F.lit(bool(model.langs))).alias("_has_letters"), *[F.col(f"`{c}`") for c in rest])
    schema = T.StructType([*given.schema.fields[2:], T.StructField(lang_pred, T.StringType(), False), T.StructField(score, T.DoubleType(), False)])
    out, shared = to_arrow_schema(schema), docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, likely = shared.value, None
        names = np.array([*model.langs, UNKNOWN], object)
        for batch in batches:
            likely = likely or model.scorer()
            best, sure = np.full(len(batch), len(model.langs)), np.zeros(len(batch))
            readable = batch.column(1).fill_null(False).to_numpy(zero_copy_only=False)
            for at, owner, word, words in word_table(batch.column(0)) if readable.any() else ():
                of_word, n = likely(words), int(owner[-1]) + 1 if len(owner) else 0
                total = np.stack([np.bincount(owner, of_word[word, i], minlength=n) for i in range(len(model.langs))], axis=1) + np.log(model.share)
                chance = np.exp(total - total.max(axis=1, keepdims=True)) if n else total
                rows = np.flatnonzero(readable[at:at + n])
                best[at + rows] = total[rows].argmax(axis=1)
                sure[at + rows] = 1 / chance[rows].sum(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(names[best], pa.string()), pa.array(sure)], schema=out)

    return given.mapInArrow(run, schema)
