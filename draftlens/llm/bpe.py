"""Byte-pair encoding and decoding of documents with a stored vocabulary."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from draftlens.llm.common import short_batches
from draftlens.sources.tables import read_table

WORD_END = "</w>"
VOCABULARY = "word_bpe_49k.json"
# Text handled at once in a task, and distinct chunks remembered between such pieces.
PIECE_BYTES = 1 << 18
REMEMBERED_CHUNKS = 100_000
# Pairs of tokens whose boundary is remembered.
REMEMBERED_PAIRS = 100_000
# Words of at most so many bytes are merged side by side, in tables of these widths.
TABLE_WIDTHS = (8, 16, 32)
# Stands for "no merge" among the ranks of merges.
NO_MERGE = np.iinfo(np.int32).max
# Texts whose ids and decoded text a task hands on at once.
ROWS_AT_ONCE = 250
# Stands between the words of one chunk and the next; chunks hold no white space.
CHUNK_END = b"\n"
_SPACE = regex.compile(rb"[ \t-\r]")


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens and merges of a word-based BPE vocabulary, and what follows from them.

    Short words are encoded by merging, many at once. That takes a step for each merge, so
    long words are encoded from their prefixes instead: a prefix of a word is summed up by the last token of its encoding: the rest is the
    encoding of the prefix before that token. Of all tokens that end the prefix, the
    last one is the one that stands beside the last token before it without a merge
    across their boundary.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        # Only the library's text steps are needed, so it gets no tokens to hold.
        empty = {"type": "BPE", "vocab": {}, "merges": []}
        library = Tokenizer.from_str(json.dumps(config | {"model": empty, "added_tokens": [],
                                                          "post_processor": None}))
        self.normal, self.words = library.normalizer, library.pre_tokenizer
        self.ids = config["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.tokens = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        self.pattern = regex.compile(config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.pattern_or_end = regex.compile(f"{self.pattern.pattern}|{CHUNK_END.decode()}")
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m)
                  for m in config["model"]["merges"]]
        self.rank = {(self.ids[a], self.ids[b]): n for n, (a, b) in enumerate(merges)}
        self.made = {self.ids[a + b]: (n, self.ids[a], self.ids[b])
                     for n, (a, b) in enumerate(merges)}
        self.edges: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        self.beside: dict[int, bool] = {}
        self.whole: dict[int, bool] = {}
        self.inner, self.final = {}, {}
        self.to_byte = to_byte = _byte_characters()
        for token, i in self.ids.items():
            ends = token.endswith(WORD_END) and token != WORD_END
            name = token.removesuffix(WORD_END) if ends else token
            if self.is_whole(i):
                (self.final if ends else self.inner)[bytes(to_byte[c] for c in name)] = i
        self.longest = max(map(len, chain(self.inner, self.final)))
        # Tokens of single bytes, inside a word and at its end; every merge's pair and result.
        self.single = np.array([[t.get(bytes([b]), -1) for b in range(256)]
                                for t in (self.inner, self.final)], dtype=np.int64)
        self.base = max(self.tokens) + 2
        pairs = np.array([a * self.base + b for a, b in self.rank], dtype=np.int64)
        ranks = np.fromiter(self.rank.values(), np.int32, len(pairs))
        order = np.argsort(pairs)
        self.pairs, self.pair_ranks = pairs[order], ranks[order]
        self.merged = np.array([self.ids[a + b] for a, b in merges], dtype=np.int64)

    def _edge(self, token: int, side: int) -> list[tuple[int, int, int]]:
        """The parts that stand at a token's edge while merges run: part, from, until rank."""
        if (token, side) not in self.edges:
            parts, until, part = [], len(self.rank), token
            while True:
                made = self.made.get(part)
                parts.append((part, made[0] if made else -1, until))
                if not made:
                    break
                until, part = made[0], made[side]
            self.edges[token, side] = parts
        return self.edges[token, side]

    def _apart(self, left: int, right: int, before: int) -> bool:
        """No merge of a rank under ``before`` joins the two across their boundary.

        Equal merges run from the left, so one inside the left token comes first and one
        inside the right token comes last.
        """
        for a, a_from, a_until in self._edge(left, 2):
            for b, b_from, b_until in self._edge(right, 1):
                rank = self.rank.get((a, b))
                if rank is not None and rank < before and a_from < rank < a_until \
                        and b_from < rank <= b_until:
                    return False
        return True

    def is_whole(self, token: int) -> bool:
        """The token's own text is encoded as this one token."""
        if token not in self.whole:
            made = self.made.get(token)
            self.whole[token] = not made or (self.is_whole(made[1]) and self.is_whole(made[2])
                                             and self._apart(made[1], made[2], made[0]))
        return self.whole[token]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which each pair of tokens merges; -1 stands for no token."""
        pairs = left * self.base + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.pair_ranks[at], NO_MERGE)

    def _merge_words(self, words: list[bytes], width: int) -> Iterator[list[int]]:
        """Token ids of words of at most ``width`` bytes.

        Each word is a row of a table. In every step each row makes its merge of lowest rank,
        the leftmost of equal ones, until none is left. A merged pair stays in its left cell.
        """
        cells = width + 1  # The last cell of a row stays empty, so rows never touch.
        data = np.array(words, dtype=f"S{cells}").view(np.uint8).reshape(-1, cells)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        table = np.where(np.arange(cells) < sizes[:, None], self.single[0][data], -1)
        rows = np.arange(len(words))
        table[rows, sizes - 1] = self.single[1][data[rows, sizes - 1]]
        tokens = table.reshape(-1)
        if np.count_nonzero(tokens >= 0) < sizes.sum():
            raise ValueError("a word has a byte without a token")
        after, before = np.arange(1, tokens.size + 1), np.arange(-1, tokens.size - 1)
        ranks = np.full(tokens.size, NO_MERGE, dtype=np.int32)
        pairs = np.flatnonzero(tokens[1:] >= 0)
        ranks[pairs] = self._ranks(tokens[pairs], tokens[pairs + 1])
        by_row = ranks.reshape(-1, cells)
        while len(rows):
            left = rows * cells + by_row[rows].argmin(axis=1)
            found = ranks[left] < NO_MERGE
            rows, left = rows[found], left[found]
            right = after[left]
            previous, following = before[left], after[right]
            tokens[left], tokens[right] = self.merged[ranks[left]], -1
            after[left], before[following] = following, left
            ranks[right] = NO_MERGE
            ranks[left] = self._ranks(tokens[left], tokens[following])
            ranks[previous] = self._ranks(tokens[previous], tokens[left])
        ids = tokens[tokens >= 0].tolist()
        ends = np.cumsum((table >= 0).sum(axis=1)).tolist()
        return (ids[start:end] for start, end in zip([0, *ends], ends))

    def encode_words(self, words: Iterable[bytes]) -> dict[bytes, list[int]]:
        """Token ids of distinct words that are not empty."""
        found, rest = {}, list(words)
        for width in TABLE_WIDTHS:
            short = [w for w in rest if len(w) <= width]
            if short:
                found.update(zip(short, self._merge_words(short, width)))
                rest = [w for w in rest if len(w) > width]
        return found | self._walk_words(rest)

    def _walk_words(self, words: Iterable[bytes]) -> dict[bytes, list[int]]:
        """Token ids of distinct words, in a depth-first walk over their shared prefixes.

        Sorted order visits the words as a trie would. The last tokens along the current
        path, and where each starts, stay on a stack, so a prefix is worked out once for
        all words that have it.
        """
        if len(self.beside) > REMEMBERED_PAIRS:
            self.beside.clear()
        beside, longest, merges = self.beside, self.longest, len(self.rank)
        found, last, starts, before = {}, [0], [0], b""
        for word in sorted(words):
            size = len(word)
            depth = 0
            for depth in range(min(len(last), size)):
                if word[:depth + 1] != before[:depth + 1]:
                    break
            del last[depth + 1:], starts[depth + 1:]
            for end in range(depth + 1, size + 1):
                tokens = self.inner if end < size else self.final
                for start in range(end - longest if end > longest else 0, end):
                    token = tokens.get(word[start:end])
                    if token is None:
                        continue
                    if not start:
                        break
                    pair = last[start] << 32 | token
                    apart = beside.get(pair)
                    if apart is None:
                        apart = beside[pair] = self._apart(last[start], token, merges)
                    if apart:
                        break
                else:
                    raise ValueError(f"no token ends {word[:end]!r}")
                last.append(token)
                starts.append(start)
            ids, at = [last.pop()], starts.pop()
            while at:
                ids.append(last[at])
                at = starts[at]
            found[word] = ids[::-1]
            before = word
        return found

    def split(self, chunk: str) -> list[bytes | int]:
        """The words of a text without white space; special tokens come as their ids."""
        parts: list[bytes | int] = []
        for piece in self.specials.split(chunk) if "<|" in chunk else (chunk,):
            if piece in self.special:
                parts.append(self.special[piece])
                continue
            if piece.isascii() or max(piece) < "\u0100":
                # Latin-1 text is normal already.
                parts += [w.encode() for w in self.pattern.findall(piece.lower())]
            else:
                words = self.words.pre_tokenize_str(self.normal.normalize_str(piece))
                parts += [bytes(map(self.to_byte.__getitem__, w)) for w, _ in words]
        return parts

    def split_plain(self, chunks: Iterable[bytes]) -> list[bytes]:
        """The words of all ``chunks`` in a row, with ``CHUNK_END`` after each chunk.

        The chunks must be Latin-1 text in UTF-8 without special tokens.
        """
        text = b"".join(c + CHUNK_END for c in chunks).decode().lower()
        return " ".join(self.pattern_or_end.findall(text)).encode().split(b" ") if text else []


class Encoder:
    """Encodes texts of one task, remembering the chunks between white space it meets most."""

    def __init__(self, definition: str):
        self.vocabulary = Vocabulary(definition)
        self.index: dict[bytes, int] = {}
        self.flat = np.zeros(0, dtype=np.int32)
        self.starts = np.zeros(1, dtype=np.int64)
        self.uses = np.zeros(0, dtype=np.int64)

    def _ids(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of remembered chunks in a row, and where each chunk's ids end."""
        lengths = self.starts[at + 1] - self.starts[at]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self.flat[np.repeat(self.starts[at] - ends + lengths, lengths) + np.arange(total)], ends

    def _forget(self) -> None:
        """Keep only the chunks used most, half as many as may be remembered."""
        kept = np.argpartition(self.uses, -(REMEMBERED_CHUNKS // 2))[-(REMEMBERED_CHUNKS // 2):]
        chunks = list(self.index)
        self.index = {chunks[i]: n for n, i in enumerate(kept.tolist())}
        self.flat, ends = self._ids(kept)
        self.starts = np.concatenate([[0], ends])
        self.uses = self.uses[kept] // 2

    def _learn(self, new: set[bytes]) -> None:
        # In UTF-8, characters beyond Latin-1 begin with a byte from 0xC4 on.
        plain = [c for c in new if (c.isascii() or max(c) < 0xC4) and b"<|" not in c]
        others = list(new.difference(plain))
        parts: list[bytes | int] = self.vocabulary.split_plain(plain)
        for chunk in others:
            parts += [*self.vocabulary.split(chunk.decode()), CHUNK_END]
        distinct = set(parts)
        found = {p: [p] for p in distinct if isinstance(p, int)}
        found |= self.vocabulary.encode_words(distinct - found.keys() - {CHUNK_END})
        found[CHUNK_END] = []
        ids = list(map(found.__getitem__, parts))
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        # Only the end of a chunk has no tokens.
        lengths = np.diff(np.cumsum(sizes)[sizes == 0], prepend=0)
        self.index.update(zip(chain(plain, others), range(len(self.index), len(self.index) + len(new))))
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(ids), np.int32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
        self.uses = np.concatenate([self.uses, np.zeros(len(new), dtype=np.int64)])

    def _piece(self, chunk_lists: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of several texts in a row, and how many each has."""
        if len(self.index) > REMEMBERED_CHUNKS:
            self._forget()
        self._learn(set(chain.from_iterable(chunk_lists)) - self.index.keys())
        at = np.fromiter(map(self.index.__getitem__, chain.from_iterable(chunk_lists)), np.int64)
        self.uses += np.bincount(at, minlength=len(self.uses))
        ids, ends = self._ids(at)
        sums = np.concatenate([[0], ends])
        bounds = np.cumsum([0, *map(len, chunk_lists)])
        return ids, np.diff(sums[bounds])

    def encode(self, texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and counts of texts, some megabytes at a time; a long text comes in pieces.

        A count belongs to the next text unless it is marked as the next piece of the same
        one by a preceding negative count (see ``encode_column``).
        """
        held, size = [], 0
        for text in texts:
            data = (text or "").encode("utf-8", "replace")
            while len(data) > PIECE_BYTES:
                space = _SPACE.search(data, PIECE_BYTES)
                if not space:
                    break
                ids, counts = self._piece([*held, data[:space.start()].split()])
                counts[-1] = ~counts[-1]
                yield ids, counts
                held, size, data = [], 0, data[space.end():]
            held.append(data.split())
            size += len(data)
            if size > PIECE_BYTES:
                yield self._piece(held)
                held, size = [], 0
        yield self._piece(held)

    def encode_column(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of a column of texts; a null text counts as empty."""
        all_ids, all_counts, open_count = [], [], 0
        for ids, counts in self.encode(t.as_py() for t in texts):
            all_ids.append(ids)
            for count in counts.tolist():
                if count < 0:
                    open_count += ~count
                else:
                    all_counts.append(open_count + count)
                    open_count = 0
        offsets = np.cumsum([0, *all_counts]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(all_ids), pa.int32()))

    def decode_column(self, ids: pa.ListArray) -> pa.Array:
        """Tokens joined by spaces, as written in the vocabulary."""
        size = max(self.vocabulary.tokens) + 1
        names = pa.array([self.vocabulary.tokens.get(i, "") for i in range(size)])
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, names.take(ids.flatten())), " ")


def encode_documents(docs: DataFrame, text: str, definition: str,
                     decoded: str | None = None) -> DataFrame:
    """Add ``ids``, the token ids of ``text``, and, if named, a column with the decoded text.

    ``definition`` is the vocabulary's JSON text. Texts are normalised, split into words
    and encoded as that file says, without special tokens around them. A null or empty text has no
    tokens. Columns of ``docs`` are kept, except that existing columns of the new names are
    replaced; naming the text column itself for the decoded text moves each text only once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    added = ["ids", *([decoded] if decoded else [])]
    rest = docs.drop(*added)
    source = docs.withColumn("__text", F.col(text)).drop(*added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, ROWS_AT_ONCE)):
            ids = encoder.encode_column(batch.column("__text"))
            columns = [*batch.columns[:-1], ids]
            names = [*batch.schema.names[:-1], "ids"]
            if decoded:
                columns.append(encoder.decode_column(ids))
                names.append(decoded)
            yield pa.RecordBatch.from_arrays(columns, names)
            pa.default_memory_pool().release_unused()

    schema = rest.select("*", F.array(F.lit(0)).alias("ids"),
                         *([F.lit("").alias(decoded)] if decoded else [])).schema
    return short_batches(source).mapInArrow(run, schema)


def digests(ids: str, decoded: str) -> dict[str, Column]:
    """Token count and SHA-256 digests of the ids (decimal, joined by spaces) and the decoded text."""
    return {"n_tokens": F.size(ids).cast("long"),
            "ids_sha256": F.sha2(F.concat_ws(" ", F.col(ids).cast("array<string>")).cast("binary"), 256),
            "decoded_sha256": F.sha2(F.col(decoded).cast("binary"), 256)}


def read_definition(folder: str | None = None, name: str = VOCABULARY) -> str:
    """A vocabulary file's text; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_digests(docs: DataFrame, definition: str) -> DataFrame:
    """Token count and digests of every document of ``docs``."""
    encoded = encode_documents(docs.select("doc_id", "text"), "text", definition, "text")
    return encoded.select("doc_id", *[c.alias(n) for n, c in digests("ids", "text").items()])


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again with the default vocabulary, as digests."""
    return token_digests(read_table(spark, folder, "documents"), read_definition())
