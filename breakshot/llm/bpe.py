"""Byte-level BPE: encoding by batched merge rounds in numpy, and decoding.

All words of a batch lie in one flat array of symbols.  In every round, each
word finds its adjacent pair of lowest rank by binary search over the sorted
pair keys, and merges it wherever it occurs, until no word has a known pair.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from breakshot.llm.shared import in_small_batches
from breakshot.llm.words import gather

# How byte-level BPE with 50,257 tokens cuts text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NO_RANK = np.iinfo(np.int64).max
CHUNK_BYTES = 2 << 20
# Distinct parts of texts whose tokens a worker remembers.
KNOWN_PARTS = 500_000


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file, by character.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = (b for b in range(256) if b not in set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def starts_piece(part: str) -> bool:
    """Whether ``part`` is cut into the same pieces after any other text: it begins with a single space and goes on."""
    return part[:1] == " " and len(part) > 1 and not part[1].isspace()


class Bpe:
    """A vocabulary and its merges, as arrays."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        alphabet, vocabulary = byte_alphabet(), stored["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        names = {i: bytes(alphabet[c] for c in t) for t, i in vocabulary.items()} | {i: t.encode() for t, i in self.special.items()}
        tokens = [names.get(i, b"") for i in range(max(names) + 1)]
        self.token_sizes = np.array([len(t) for t in tokens], np.int64)
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.width = len(tokens)
        self.of_byte = np.zeros(256, np.int64)
        for character, byte in alphabet.items():
            self.of_byte[byte] = vocabulary.get(character, 0)
        merges = [m if isinstance(m, list) else m.split(" ") for m in stored["model"]["merges"]]
        keys = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.forget()
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def forget(self) -> None:
        """Empty the store of parts encoded so far."""
        self.known: dict[str, int] = {}
        self.known_sizes, self.known_tokens = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def rank(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of the pairs that start ``at`` these places; ``NO_RANK`` if unknown or across words."""
        right = np.minimum(at + 1, len(symbols) - 1)
        keys = symbols[at] * self.width + symbols[right]
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[found] == keys) & (owner[at] == owner[right]) & (right > at), self.ranks[found], NO_RANK)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Number of tokens of each word, and the tokens of all words in order."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), sizes)
        rank = self.rank(symbols, owner, np.arange(len(symbols)))
        done_owner, done_symbols = [], []
        while len(symbols):
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.r_[first, len(symbols)]))
            # Words without a known pair are finished.
            over = lowest == NO_RANK
            done_owner.append(owner[over])
            done_symbols.append(symbols[over])
            hit = np.flatnonzero((rank == lowest) & ~over)
            # Of overlapping pairs ("aaa"), every second one from the left merges.
            place = np.arange(len(hit))
            since = place - np.maximum.accumulate(np.where(np.diff(hit, prepend=-2) != 1, place, 0))
            hit = hit[since % 2 == 0]
            symbols[hit] = self.merged[rank[hit]]
            keep = ~over
            keep[hit + 1] = False
            moved = (np.cumsum(keep) - 1)[hit]
            symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
            # Only pairs with a merged symbol have a new rank.
            changed = np.concatenate((moved, moved[moved > 0] - 1))
            rank[changed] = self.rank(symbols, owner, changed)
        owners, tokens = np.concatenate([*done_owner, owner]), np.concatenate([*done_symbols, symbols])
        return np.bincount(owners, minlength=len(words)), tokens[np.argsort(owners, kind="stable")]

    def encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``merge``, for texts that may hold several pieces and special tokens."""
        pieces, counts, special = [], [], {}
        for joined, run in groupby(parts, starts_piece):
            some = list(run)
            text = "".join(some) if joined else ""
            if joined and not any(s in text for s in self.special):
                found = PIECES.findall(text)
                ends, part_ends = (np.cumsum(np.fromiter(map(len, x), np.int64, len(x))) for x in (found, some))
                pieces += found
                counts += np.diff(np.searchsorted(ends, part_ends, "right"), prepend=0).tolist()
                continue
            for part in some:
                before = len(pieces)
                for i, stretch in enumerate(self.splitter.split(part) if any(s in part for s in self.special) else (part,)):
                    if i % 2:
                        special[len(pieces)] = self.special[stretch]
                        pieces.append("")
                    elif stretch:
                        pieces += PIECES.findall(stretch)
                counts.append(len(pieces) - before)
        index = {p: i for i, p in enumerate(dict.fromkeys(pieces))}
        sizes, tokens = self.merge([p.encode() for p in index])
        order = np.fromiter(map(index.__getitem__, pieces), np.int64, len(pieces))
        taken, flat = sizes[order], gather(sizes, tokens, order)
        if special:
            flat = np.insert(flat, np.cumsum(taken)[list(special)], list(special.values()))
            taken[list(special)] = 1
        return np.add.reduceat(np.r_[taken, 0], np.cumsum(counts) - counts) * (np.array(counts) > 0), flat

    def look_up(self, parts: list[str]) -> np.ndarray:
        """The position of each part among the known ones; unknown ones are encoded first."""
        if len(self.known) > KNOWN_PARTS:
            self.forget()
        new = [p for p in parts if p not in self.known]
        if new:
            sizes, tokens = self.encode_parts(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.known_sizes = np.concatenate((self.known_sizes, sizes))
            self.known_tokens = np.concatenate((self.known_tokens, tokens.astype(np.int32)))
        return np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The token ids of each text; null is an empty text."""
        texts = texts.fill_null("")
        # Cut at single spaces where that can't change a piece: a text in which a
        # space meets other white space or the end is one part.
        plain = np.array(pc.invert(pc.match_substring_regex(texts, r" (?:[\s\x0B\x1C-\x1F\x{85}\p{Z}]|$)")), bool)
        whole = texts.to_pylist()
        lists = pc.split_pattern(texts.filter(pa.array(plain)), " ")
        sizes = np.ones(len(whole), np.int64)
        sizes[plain] = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        coded = lists.flatten().dictionary_encode()
        heads = np.zeros(len(coded), bool)
        heads[(np.cumsum(sizes[plain]) - sizes[plain])] = True
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        index = coded.indices.to_numpy().astype(np.int64)
        # The first segment of a text has no space before it; all others do.
        firsts = index[heads]
        index[heads] = firsts + len(distinct)
        order = np.empty(int(sizes.sum()), np.int64)
        of_plain = np.repeat(plain, sizes)
        order[of_plain] = index
        order[~of_plain] = np.arange(int((~plain).sum())) + 2 * len(distinct)
        used = np.bincount(order, minlength=0) > 0
        later, first, rest = (np.flatnonzero(u).tolist() for u in np.split(used, [len(distinct), 2 * len(distinct)]))
        left = [t for t, p in zip(whole, plain, strict=True) if not p]
        parts = [" " + distinct[i] for i in later] + [distinct[i] for i in first] + [left[i] for i in rest]
        order = self.look_up(parts)[(np.cumsum(used) - 1)[order]]
        ends = np.r_[0, np.cumsum(self.known_sizes[order])][np.r_[0, np.cumsum(sizes)]]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(gather(self.known_sizes, self.known_tokens, order)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of token ids; bytes that aren't UTF-8 become U+FFFD."""
        flat = ids.flatten().to_numpy().astype(np.int64)
        data = gather(self.token_sizes, self.token_bytes, flat).tobytes()
        ends = np.r_[0, np.cumsum(self.token_sizes[flat])]
        cuts = ends[np.r_[0, np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False))]].tolist()
        return pa.array([data[a:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:], strict=False)], pa.string())


@lru_cache(maxsize=4)
def load(path: str) -> Bpe:
    return Bpe(path)


def chunks(values: pa.Array, sizes: pa.Array, max_size: int) -> Iterator[pa.Array]:
    """Slices of ``values`` that hold about ``max_size`` at most by ``sizes`` (a single larger value stays whole)."""
    start, held = 0, 0
    for i, size in enumerate(sizes.fill_null(0).to_pylist()):
        if held and held + size > max_size:
            yield values.slice(start, i - start)
            start, held = i, 0
        held += size
    yield values.slice(start)


def token_ids(text: Column, tokenizer: str) -> Column:
    """The token ids of a text column; null and empty texts give an empty list.

    ``tokenizer`` is the path of a byte-level BPE vocabulary in the JSON format of
    the tokenizers library, readable under that path by every worker.  Special
    tokens written in a text count as such; none are added.
    """

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        bpe = load(tokenizer)
        return pa.concat_arrays([bpe.encode(part) for part in chunks(texts, pc.binary_length(texts), CHUNK_BYTES)])

    return encode(text)


def text_of(ids: Column, tokenizer: str) -> Column:
    """The text of a column of token ids, special tokens included; null ids give an empty text."""

    @F.arrow_udf(T.StringType())
    def decode(lists: pa.Array) -> pa.Array:
        bpe = load(tokenizer)
        return pa.concat_arrays([bpe.decode(part) for part in chunks(lists, pc.list_value_length(lists), CHUNK_BYTES // 4)])

    return decode(ids)


def round_trip(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, ids, decoded)`` for every row of ``docs``; only these two columns are read."""
    encoded = in_small_batches(docs).select(id_col, token_ids(F.col(text_col), tokenizer).alias("ids"))
    return encoded.select(id_col, "ids", text_of(F.col("ids"), tokenizer).alias("decoded"))


def digests(tokens: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``(id_col, n_tokens, ids_sha256, decoded_sha256)`` of a ``round_trip``, to compare corpora without moving them."""
    return tokens.select(
        id_col,
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
