"""Packing of tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SENTENCE_ENDS = (".", "!", "?")
# Most words are such letters, with or without such marks behind them.
LETTERS = "abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
MARKS = ".,;:!?"
# Texts are encoded together up to about so many bytes.
TEXT_BYTES = 1 << 23
# A longer sentence (code, tables) may also be cut inside, after every so many tokens.
LONG_SENTENCE = 64
PIECES = "start long, tokens binary, doc_tokens long, sequence_id long, offset long"


def _spelling(tokenizer: Tokenizer) -> dict[int, str] | None:
    """How the tokenizer's model reads each of ``LETTERS``.

    None unless the tokenizer lower-cases them, takes a run of them as one piece, letter by
    letter, and never joins them with one of ``MARKS`` behind them.
    """
    normalizer, splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
    if normalizer is None or splitter is None or normalizer.normalize_str(LETTERS.upper()) != LETTERS:
        return None
    if any(set(token.content.lower()) <= set(LETTERS + MARKS) for token in tokenizer.get_added_tokens_decoder().values()):
        return None
    read = {ord(letter): "".join(piece for piece, _ in splitter.pre_tokenize_str(letter)) for letter in LETTERS}
    for mark in MARKS:
        pieces = [piece for piece, _ in splitter.pre_tokenize_str(LETTERS + mark)]
        if len(pieces) != 2 or pieces[0] != LETTERS.translate(read):
            return None
    return read


class WordIds:
    """Token ids of texts, with the ids of each distinct word looked up once.

    For tokenizers that drop white space, so that a text's ids are those of its words in a
    row. Where the tokenizer allows it, "Word," is looked up as "word" and ",", which are
    far fewer. The table of words starts anew when it holds ``max_words``.
    """

    _loaded: dict[str, "WordIds"] = {}

    def __init__(self, path: str, max_words: int = 1_000_000):
        self.tokenizer, self.max_words = Tokenizer.from_file(path), max_words
        self.spelling = _spelling(self.tokenizer)
        self._clear()

    @classmethod
    def load(cls, path: str) -> "WordIds":
        """The tokenizer of this Python worker, kept from one task to the next."""
        if path not in cls._loaded:
            # Spark runs a task per core already.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def _clear(self) -> None:
        self.index: dict[str, int] = defaultdict()
        self.index.default_factory = self.index.__len__
        self.ids = np.empty(1 << 16, np.uint32)
        self.first = np.zeros(1, np.int32)

    def _encode_letters(self, words: list[str]) -> list[list[int]]:
        tokenize = self.tokenizer.model.tokenize
        return [[token.id for token in tokenize(word.translate(self.spelling))] for word in words]

    def _encode_any(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _look_up(self, words: pa.Array, encode: Callable[[list[str]], list[list[int]]]) -> np.ndarray:
        """The number of each word in the table, where ``encode`` gives the ids of new ones."""
        distinct = words.dictionary_encode()
        known = len(self.index)
        names = distinct.dictionary.to_numpy(zero_copy_only=False)
        numbers = np.fromiter(map(self.index.__getitem__, names), np.int64, len(names))
        coded = encode(names[numbers >= known].tolist())
        ends = self.first[-1] + np.cumsum([len(ids) for ids in coded], dtype=np.int32)
        self.first = np.concatenate([self.first, ends])
        begin, end = int(self.first[known]), int(self.first[-1])
        if end > len(self.ids):
            self.ids = np.resize(self.ids, max(2 * len(self.ids), end))
        self.ids[begin:end] = np.fromiter(chain.from_iterable(coded), np.uint32, end - begin)
        return numbers[distinct.indices.to_numpy()]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """The ids of each word."""
        if self.spelling is None:
            parts = [self._look_up(words, self._encode_any)]
        else:
            plain = pc.match_substring_regex(words, f"^[{LETTERS}{LETTERS.upper()}]+[{MARKS}]*$")
            letters = pc.if_else(plain, pc.utf8_lower(pc.utf8_rtrim(words, MARKS)), "")
            others = pc.if_else(plain, pc.utf8_ltrim(words, LETTERS + LETTERS.upper()), words)
            parts = [self._look_up(letters, self._encode_letters), self._look_up(others, self._encode_any)]
        ids = pa.ListArray.from_arrays(self.first, self.ids).take(pa.array(np.stack(parts, axis=1).ravel()))
        return pa.ListArray.from_arrays(ids.offsets[:: len(parts)], ids.values)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per text its ids and the positions in them where a sentence ends."""
        # Long words have many ids: both numbers bound the memory of a table that is kept.
        if len(self.index) > self.max_words or self.first[-1] > 8 * self.max_words:
            self._clear()
        split = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        ends_sentence = np.zeros(len(words.dictionary), bool)
        for mark in SENTENCE_ENDS:
            ends_sentence |= pc.ends_with(words.dictionary, mark).to_numpy(zero_copy_only=False)
        ends_sentence = ends_sentence[words.indices.to_numpy()]
        coded = self._encode_words(words.dictionary).take(words.indices)
        ids, ends = coded.values.to_numpy(), coded.offsets.to_numpy().astype(np.int64)
        of_text = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())]).tolist()
        for a, b in zip(of_text, of_text[1:]):
            yield ids[ends[a] : ends[b]], ends[a + 1 : b + 1][ends_sentence[a:b]] - ends[a]


def choose_cuts(boundaries: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """Cut a run of tokens into windows of at most ``length`` at the least total cost.

    ``boundaries`` are the ascending positions where a cut is allowed; the first and last
    are the ends of the run, and neighbours are at most ``length`` apart. A window costs
    its padding, a cut its penalty in tokens. The best predecessor of a position is the
    cheapest boundary in the window before it. What follows that boundary costs a window
    more, so it stays the best for all positions in its reach, which are filled in at once.
    """
    reachable = np.searchsorted(boundaries, boundaries + length, "right").tolist()
    earliest = np.searchsorted(boundaries, boundaries - length).tolist()
    # Cost up to a boundary plus its position: what counts when windows are compared.
    cost = np.empty(len(boundaries))
    cost[0] = boundaries[0]
    back = np.zeros(len(boundaries), np.int64)
    at = 1
    while at < len(boundaries):
        best = at - 1 - int(cost[earliest[at] : at][::-1].argmin())
        end = reachable[best]
        cost[at:end] = cost[best] + length + penalties[at:end]
        back[at:end] = best
        at = end
    cuts, i = [], len(boundaries) - 1
    while i:
        cuts.append(int(boundaries[i]))
        i = back[i]
    return cuts[::-1]


def _powers_of_two(start: int, end: int) -> list[int]:
    """Ends of windows that split [start, end) into lengths that are powers of two."""
    cuts = []
    while start < end:
        start += 1 << (end - start).bit_length() - 1
        cuts.append(start)
    return cuts


class _Block:
    """Documents of a task that are not yet packed, in order."""

    def __init__(self, length: int, sentence_penalty: float, hard_penalty: float):
        self.length, self.sentence_penalty, self.hard_penalty = length, sentence_penalty, hard_penalty
        self.rows: list[int] = []  # position of the document in the task
        self.skipped: list[int] = []  # its tokens packed before
        self.ids: list[np.ndarray] = []
        self.sentences: list[np.ndarray] = []
        self.n_tokens = 0

    def add(self, row: int, ids: np.ndarray, sentences: np.ndarray, skipped: int = 0) -> None:
        self.rows.append(row)
        self.skipped.append(skipped)
        self.ids.append(ids)
        self.sentences.append(sentences)
        self.n_tokens += len(ids)

    def _cuts(self, firsts: np.ndarray) -> list[int]:
        sentences = np.concatenate([s + f for s, f in zip(self.sentences, firsts)])
        allowed = np.zeros(self.n_tokens + 1, bool)
        allowed[firsts] = allowed[sentences] = allowed[-1] = True
        soft = np.flatnonzero(allowed)
        gaps = np.diff(soft)
        wide = gaps > LONG_SENTENCE
        hard = [np.arange(a + LONG_SENTENCE, a + gap, LONG_SENTENCE) for a, gap in zip(soft[:-1][wide], gaps[wide])]
        hard = np.concatenate([np.empty(0, np.int64), *hard])
        boundaries = np.sort(np.concatenate([soft, hard]))
        penalties = np.full(len(boundaries), self.sentence_penalty)
        penalties[np.searchsorted(boundaries, firsts)] = 0
        penalties[-1] = 0
        penalties[np.searchsorted(boundaries, hard)] = self.hard_penalty
        return choose_cuts(boundaries, penalties, self.length)

    def pack(self, last: bool) -> tuple["_Block", dict[str, np.ndarray], np.ndarray]:
        """The rest to carry on, the pieces as columns, and the tokens they cover."""
        sizes = np.fromiter(map(len, self.ids), np.int64, len(self.ids))
        firsts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        cuts = self._cuts(firsts)
        begin = cuts[-2] if len(cuts) > 1 else 0
        if last:
            if self.n_tokens - begin < self.length:
                cuts = cuts[:-1] + _powers_of_two(begin, self.n_tokens)
            end = self.n_tokens
        else:
            cuts, end = cuts[:-1], begin
        rest = _Block(self.length, self.sentence_penalty, self.hard_penalty)
        for i in np.flatnonzero(firsts + sizes > end):
            skip = max(0, end - firsts[i])
            rest.add(self.rows[i], self.ids[i][skip:], self.sentences[i][self.sentences[i] > skip] - skip, self.skipped[i] + skip)
        stream = np.concatenate(self.ids)[:end]
        windows = np.concatenate([[0], cuts]).astype(np.int64)
        edges = np.union1d(firsts[firsts < end], windows)
        starts = edges[:-1]
        doc = np.searchsorted(firsts, starts, "right") - 1
        window = np.searchsorted(windows, starts, "right") - 1
        pieces = {
            "row": np.array(self.rows)[doc],
            "start": starts - firsts[doc] + np.array(self.skipped)[doc],
            "window": window,
            "offset": starts - windows[window],
            "edges": edges,
        }
        return rest, pieces, stream


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = 2,
                   sentence_penalty: float = 8.0, hard_penalty: float = 24.0, block_tokens: int = 1 << 19,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut the documents, in their order, into sequences of at most ``length`` tokens.

    A document is the ids of its text and then ``end_id``. Cuts fall between documents or,
    for ``sentence_penalty`` tokens, between sentences, wherever that makes padding plus
    penalties smallest. A sentence of over 64 tokens may be cut inside for
    ``hard_penalty`` tokens. Each task packs its own rows without a shuffle,
    ``block_tokens`` at a time; its last tokens go to sequences whose lengths are powers
    of two, which need no padding.

    Returns a row per piece: the id column, ``start`` (ids of the document before it),
    ``tokens`` (ids as little-endian unsigned 32-bit numbers), ``doc_tokens`` (ids of the
    document), ``sequence_id`` and ``offset`` (position in the sequence).

    NULL and empty texts are one ``end_id``. Rows with equal or NULL ids are documents of
    their own. Other input columns are ignored. The tokenizer must drop white space.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordIds.load(tokenizer_path)
        next_sequence = TaskContext.get().partitionId() << 33
        block = _Block(length, sentence_penalty, hard_penalty)
        ids, totals = {}, {}
        n_rows = 0

        def flush(last: bool) -> pa.RecordBatch:
            nonlocal block, next_sequence
            block, pieces, stream = block.pack(last)
            rows = pieces["row"].tolist()
            offsets = pa.py_buffer((pieces["edges"] * 4).astype(np.int32))
            tokens = pa.Array.from_buffers(pa.binary(), len(rows), [None, offsets, pa.py_buffer(stream.astype("<u4"))])
            out = pa.RecordBatch.from_arrays(
                [
                    pa.array([ids[r] for r in rows], id_type),
                    pa.array(pieces["start"]),
                    tokens,
                    pa.array([totals[r] for r in rows], pa.int64()),
                    pa.array(pieces["window"] + next_sequence),
                    pa.array(pieces["offset"]),
                ],
                [id_col, "start", "tokens", "doc_tokens", "sequence_id", "offset"],
            )
            next_sequence += int(pieces["window"].max(initial=-1)) + 1
            waiting = set(block.rows)
            for r in [r for r in ids if r not in waiting]:
                del ids[r], totals[r]
            return out

        for batch in batches:
            id_type = batch.schema.field(0).type
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64)
            starts = np.flatnonzero(np.diff(np.cumsum(sizes) // TEXT_BYTES, prepend=-1)).tolist()
            for at, end in zip(starts, [*starts[1:], batch.num_rows]):
                part = batch.slice(at, end - at)
                coded = coder.encode(part.column(1))
                for doc_id, (tokens, sentences) in zip(part.column(0).to_pylist(), coded):
                    tokens = np.append(tokens, np.uint32(end_id))
                    ids[n_rows], totals[n_rows] = doc_id, len(tokens)
                    block.add(n_rows, tokens, sentences[sentences < len(tokens) - 1])
                    n_rows += 1
                    if block.n_tokens >= block_tokens:
                        yield flush(last=False)
        if block.n_tokens:
            yield flush(last=True)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(pack, f"`{id_col}` {kind}, {PIECES}")
