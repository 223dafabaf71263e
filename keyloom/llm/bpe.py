"""Byte-pair encoding and decoding of whole texts.

A tokenizer file of the ``tokenizers`` library (byte-level BPE) is read once
through Spark, broadcast (its size is that of the vocabulary, not of the data)
and applied in Arrow batches without any shuffle.

The encoder works on the distinct words of a batch.  Sorted, they are the
leaves of a trie in depth-first order: two neighbours share the path up to
their common prefix.  Along the path each node keeps one state, the last token
of the encoding of its prefix, so shared prefixes are encoded once.  The last
token of a prefix is the one vocabulary suffix that may follow the last token
of what stands before it, where "may follow" means that merging both byte
strings as one word gives the two tokens again.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
         r"|\s+(?!\S)|\s+")
# Characters whose letter, number and space classes are the same in every recent
# Unicode version.  Texts with others are split by the tokenizers library itself.
SETTLED = ("\x00-ԯḀ-⁯₠-₿℀-↋←-⏿─-➿"
           "　-鿯가-힣＀-￯\U0001f300-\U0001f64f")
#: Encoded words kept from batch to batch of a task.
REMEMBERED_WORDS = 400_000
#: Pairs of tokens kept likewise, with whether they can stand side by side.
REMEMBERED_PAIRS = 400_000
#: Texts whose words are held as Python strings at the same time.
TEXTS_AT_ONCE = 500
NEVER = float("inf")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the letters
    from U+0100 on, in order.
    """
    own = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The tokenizer file's JSON text: a local file of the calling program, or a URI that Spark can read."""
    if "://" not in path:
        with open(path, encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).first()[0]


def token_bytes(spec: dict) -> dict[int, bytes]:
    """The bytes that each id stands for, special tokens included."""
    letters = byte_letters()
    return ({i: bytes(letters[c] for c in token) for token, i in spec["model"]["vocab"].items()}
            | {t["id"]: t["content"].encode() for t in spec["added_tokens"]})


def decode(ids: np.ndarray, pieces: dict[int, bytes]) -> str:
    """Text of a list of ids; broken UTF-8 becomes U+FFFD."""
    return b"".join(map(pieces.__getitem__, ids.tolist())).decode(errors="replace")


class PrefixEncoder:
    """Encodes texts with one byte-level BPE vocabulary."""

    def __init__(self, tokenizer_json: str):
        import regex
        from tokenizers import pre_tokenizers

        spec = json.loads(tokenizer_json)
        split = spec["pre_tokenizer"] or {}
        if (spec["model"]["type"] != "BPE" or split.get("type") != "ByteLevel"
                or split.get("add_prefix_space") or spec.get("normalizer")):
            raise ValueError("only byte-level BPE without a normalizer or an added first space is supported")
        letters = byte_letters()
        self._letters = letters
        as_bytes = lambda token: bytes(letters[c] for c in token)
        self.ids = {as_bytes(t): i for t, i in spec["model"]["vocab"].items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self._rank = {(as_bytes(a), as_bytes(b)): r for r, (a, b) in enumerate(pairs)}
        self._packed = {t: i.to_bytes(4, "little") for t, i in self.ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._parts = {a + b: (a, b) for a, b in self._rank}
        self._lengths = self._lengths_by_ending()
        self._whole = lru_cache(None)(lambda t: self.merge(t) == [t])
        self._tails = lru_cache(None)(lambda t: self._edge(t, 1))
        self._heads = lru_cache(None)(lambda t: self._edge(t, 0))
        self._follows: dict[tuple[bytes, bytes], bool] = {}
        self._known: dict[str, bytes] = {}
        self._words = regex.compile(WORDS)
        self._unsettled = regex.compile(f"[^{SETTLED}]")
        self._specials = regex.compile("(" + "|".join(
            regex.escape(s) for s in sorted(self.special, key=len, reverse=True)) + ")") if self.special else None
        self._splitter = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)

    def merge(self, word: bytes) -> list[bytes]:
        """Plain BPE of a short byte string: join the best-ranked pair until none is left."""
        parts = [word[i:i + 1] for i in range(len(word))]
        while len(parts) > 1:
            ranked = [(self._rank.get(p, 1 << 60), i) for i, p in enumerate(zip(parts, parts[1:]))]
            best, i = min(ranked)
            if best == 1 << 60:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _lengths_by_ending(self) -> dict[bytes, list[int]]:
        """Lengths of the tokens that a prefix can end with, longest first, by its last three bytes or fewer."""
        found: dict[bytes, set[int]] = {}
        for token in self.ids:
            found.setdefault(token[-3:], set()).add(len(token))
        for ending in sorted(found, key=len):
            for n in range(1, len(ending)):
                found[ending] |= {m for m in found.get(ending[n:], ()) if m == len(ending) - n}
        return {ending: sorted(n, reverse=True) for ending, n in found.items()}

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The pieces that stand at one edge of a token while it is merged, each with the rank that absorbs it."""
        pieces = [(token, NEVER)]
        while parts := self._parts.get(pieces[-1][0]):
            pieces.append((parts[side], self._rank[parts]))
        return pieces[::-1]

    def _may_follow(self, before: bytes, token: bytes) -> bool:
        """Whether merging both as one word leaves the border between them."""
        key = (before, token)
        known = self._follows.get(key)
        if known is None:
            if len(self._follows) > REMEMBERED_PAIRS:
                self._follows.clear()
            known = self._follows[key] = self._whole(token) and self._border_holds(self._tails(before), self._heads(token))
        return known

    def _border_holds(self, left: list, right: list) -> bool:
        """No pair across the border may be merged before one of its pieces is absorbed; of equal pairs the left one is merged first."""
        i = j = 0
        while True:
            (x, x_gone), (y, y_gone) = left[i], right[j]
            rank = self._rank.get((x, y), NEVER)
            if rank < x_gone and rank <= y_gone:
                return False
            if x_gone == y_gone == NEVER:
                return True
            if x_gone <= y_gone:
                i += 1
            else:
                j += 1

    def encode_words(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Each distinct word with its ids as little-endian unsigned 32-bit integers."""
        last: list[bytes] = [b""]  # by depth: last token of the prefix's encoding
        previous = b""
        ids, lengths, may_follow, whole, packed = self.ids, self._lengths, self._may_follow, self._whole, self._packed
        for word in sorted(words):
            shared, most = 0, min(len(word), len(previous))
            while shared < most and word[shared] == previous[shared]:
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                ending = word[max(0, end - 3):end]
                for n in lengths.get(ending) or lengths.get(ending[1:]) or lengths[ending[2:]]:
                    if n > end:
                        continue
                    token = word[end - n:end]
                    if token in ids and (may_follow(last[end - n], token) if n < end else whole(token)):
                        last.append(token)
                        break
            tokens, end = [], len(word)
            while end:
                tokens.append(packed[last[end]])
                end -= len(last[end])
            previous = word
            yield word, b"".join(reversed(tokens))

    def forget(self) -> None:
        """Frees what was remembered; Python workers live on after a task."""
        self._known.clear()
        self._follows.clear()

    def _split(self, text: str) -> list[str]:
        if not self._unsettled.search(text):
            return self._words.findall(text)
        letters = self._letters
        return [bytes(letters[c] for c in piece).decode() for piece, _ in self._splitter.pre_tokenize_str(text)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text, packed as in ``encode_words``; null encodes as empty."""
        split = [self._specials.split(t or "") if self._specials else [t or ""] for t in texts]
        words = [[part if i % 2 else self._split(part) for i, part in enumerate(parts)] for parts in split]
        new = {w for parts in words for i, part in enumerate(parts) if i % 2 == 0 for w in part}
        if len(self._known) + len(new) > REMEMBERED_WORDS:
            self._known.clear()
        new.difference_update(self._known)
        by_bytes = {w.encode(): w for w in new}
        for word, ids in self.encode_words(list(by_bytes)):
            self._known[by_bytes[word]] = ids
        of = self._known.__getitem__
        return [b"".join(self.special[part].to_bytes(4, "little") if i % 2 else b"".join(map(of, part))
                         for i, part in enumerate(parts)) for parts in words]


@lru_cache(1)
def _encoder(tokenizer_json: str) -> PrefixEncoder:
    """One encoder per Python worker."""
    return PrefixEncoder(tokenizer_json)


@lru_cache(1)
def _pieces(tokenizer_json: str) -> dict[int, bytes]:
    return token_bytes(json.loads(tokenizer_json))


def encode_texts(docs: DataFrame, tokenizer_json: str, text: str = "text", ids: str = "ids", decodes: str | None = "decodes") -> DataFrame:
    """Adds ``ids``, the token ids of the column ``text``, and ``decodes``, whether they decode to it (None: no such column).

    Null and empty texts get an empty list.  Other columns stay as they are;
    those already named so are replaced.  Repeated rows are encoded alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pieces = None, _pieces(shared.value) if decodes else None
        for batch in batches:
            encoder = encoder or _encoder(shared.value)
            packed = [ids for i in range(0, len(batch), TEXTS_AT_ONCE)
                      for ids in encoder.encode(batch.column(0).slice(i, TEXTS_AT_ONCE).to_pylist())]
            values = np.frombuffer(b"".join(packed), "<i4")
            ends = np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])]).astype("i4")
            column = pa.ListArray.from_arrays(pa.array(ends), pa.array(values, pa.int32()))
            added = [column]
            if decodes:
                same = [decode(values[a:b], pieces) == (t or "") for a, b, t in zip(ends[:-1], ends[1:], batch.column(0).to_pylist())]
                added.append(pa.array(same, pa.bool_()))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *added], schema=out)
        if encoder:
            encoder.forget()

    rest = [c for c in docs.columns if c not in (ids, decodes)]
    given = docs.select(F.col(f"`{text}`").alias("_encoded_text"), *[F.col(f"`{c}`") for c in rest])
    schema = T.StructType([*given.schema.fields[1:], T.StructField(ids, T.ArrayType(T.IntegerType(), False), False)])
    if decodes:
        schema = schema.add(decodes, T.BooleanType(), False)
    from pyspark.sql.pandas.types import to_arrow_schema
    out = to_arrow_schema(schema)
    return given.mapInArrow(apply, schema)


def decode_ids(docs: DataFrame, tokenizer_json: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Adds ``text``, what the list column ``ids`` decodes to; a null list gives an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf("string")
    def decoded(column):
        pieces = _pieces(shared.value)
        return column.map(lambda x: "" if x is None else decode(np.asarray(x), pieces))

    return docs.withColumn(text, decoded(F.col(f"`{ids}`")))
