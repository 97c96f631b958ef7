"""Token counts from a compiled finite-state tokenizer, without building token ids.

Two machines do the work. The first is a deterministic transducer over character classes: it
splits text into the pieces that the tokenizer's pattern would find, and its transitions say
where a piece begins. A block of text is cut into chunks that are read side by side. Each chunk
yields a map from every possible entry state to its exit state, the maps are composed by a
parallel prefix scan, and a second reading from the now known entry states marks the pieces.
The second machine moves from piece to piece; its transitions carry the number of tokens
emitted, compiled from the vocabulary's merges when a piece is first met.
"""

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table, spread
from .tokenizer import build_encoder, default_vocabulary, read_vocabulary

# Character classes. Letters that can continue an apostrophe have classes of their own.
LETTER, STMD, R, V, L, E, NUMBER, OTHER, SPACE, BLANK, APOSTROPHE, END = range(12)
# States: what the piece under construction is, or what may still decide how it is cut.
(START, LETTERS, NUMBERS, OTHERS, ONE_SPACE, ONE_BLANK, SPACES, BLANKS, QUOTE,
 QUOTE_R, QUOTE_V, QUOTE_L, CUT) = range(13)
HERE, BEFORE = 1, 2  # a piece begins at this character; one began at the character before it


def build_transitions():
    """(next state, emission) for every state and class, as two flat tables."""
    step, emit = np.zeros((13, 12), np.uint8), np.zeros((13, 12), np.uint8)
    home = {**dict.fromkeys((LETTER, STMD, R, V, L, E), LETTERS), NUMBER: NUMBERS, OTHER: OTHERS,
            SPACE: ONE_SPACE, BLANK: ONE_BLANK, APOSTROPHE: QUOTE, END: START}
    for state in range(13):
        for kind in range(12):
            goes, says = home[kind], HERE
            if kind == END:
                says = BEFORE if state in (QUOTE_R, QUOTE_V, QUOTE_L) else 0
            elif state in (ONE_SPACE, ONE_BLANK, SPACES, BLANKS):
                if kind in (SPACE, BLANK):
                    goes, says = SPACES if kind == SPACE else BLANKS, 0
                else:  # the last blank of a run stands alone, or leads the next piece if a space
                    joined = state in (ONE_SPACE, SPACES)
                    goes = OTHERS if joined and kind == APOSTROPHE else goes
                    says = BEFORE * (state in (SPACES, BLANKS)) + HERE * (not joined)
            elif state == QUOTE and kind in (STMD, R, V, L):
                goes, says = {STMD: CUT, R: QUOTE_R, V: QUOTE_V, L: QUOTE_L}[kind], 0
            elif (state, kind) in ((QUOTE_R, E), (QUOTE_V, E), (QUOTE_L, L)):
                goes, says = CUT, 0
            elif state in (QUOTE_R, QUOTE_V, QUOTE_L):
                says = BEFORE + HERE * (goes != LETTERS)
            elif state in (QUOTE, OTHERS) and kind in (OTHER, APOSTROPHE):
                goes, says = OTHERS, 0
            elif (state, goes) in ((LETTERS, LETTERS), (NUMBERS, NUMBERS)):
                says = 0
            step[state, kind], emit[state, kind] = goes, says
    return step.ravel(), emit.ravel()


def class_table():
    """The class of every code point."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    classes = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", BLANK)):
        for run in regex.finditer(pattern, every):
            a, b = ord(run[0][0]), ord(run[0][-1])
            classes[a:b + 1] = kind
    for characters, kind in (("stmd", STMD), ("r", R), ("v", V), ("l", L), ("e", E), (" ", SPACE),
                             ("'", APOSTROPHE)):
        for c in characters:
            classes[ord(c)] = kind
    return classes


def piece_starts(kinds, step, emit, chunk=1024):
    """Marks where pieces begin in a stream of character classes that starts in START."""
    n = -(-len(kinds) // chunk)
    grid = np.full(n * chunk, END, np.uint8)
    grid[:len(kinds)] = kinds
    grid = np.ascontiguousarray(grid.reshape(n, chunk).T)
    maps = np.repeat(np.arange(13, dtype=np.uint8)[:, None], n, 1)
    for row in grid:
        maps = step[maps * np.uint8(12) + row]
    width = 1
    while width < n:  # after each round a map covers twice as many chunks
        maps[:, width:] = np.take_along_axis(maps[:, width:], maps[:, :-width].astype(np.intp), 0)
        width *= 2
    state = np.concatenate([np.zeros(1, np.uint8), maps[START, :-1]])
    said = np.empty_like(grid)
    for i, row in enumerate(grid):
        at = state * np.uint8(12) + row
        said[i], state = emit[at], step[at]
    said = said.T.ravel()[:len(kinds)]
    begins = (said & HERE).astype(bool)
    begins[:-1] |= (said[1:] & BEFORE).astype(bool)
    return begins


class PieceWeights(dict):
    """Tokens emitted on the transition for a piece, compiled at first use. It starts anew
    when full, which bounds memory and changes no count."""

    def __init__(self, encoder, limit=300_000):
        super().__init__()
        self.encoder, self.limit = encoder, limit

    def __missing__(self, piece):
        if len(self) >= self.limit:
            self.clear()
        weight = self[piece] = len(self.encoder._encode_single_piece(piece))
        return weight


class CountingMachine:
    """Both machines for one vocabulary."""

    def __init__(self, vocabulary):
        self.encoder = build_encoder(vocabulary)
        self.special = regex.compile("|".join(map(regex.escape, vocabulary[1])) or r"(?!)")
        self.weights = PieceWeights(self.encoder)
        self.classes = class_table()
        self.step, self.emit = build_transitions()

    def count(self, texts, block_chars=1 << 20):
        """Number of tokens of each text, in bounded blocks."""
        counts = np.zeros(len(texts), np.int64)
        parts, owners, size = [], [], 0
        for i, text in enumerate(texts):
            if not text:
                continue
            found = self.special.findall(text)  # each special string is one token
            counts[i] = len(found)
            for part in self.special.split(text) if found else [text]:
                parts.append(part)
                owners.append(i)
                size += len(part) + 1
            if size >= block_chars:
                self._add(counts, parts, owners)
                parts, owners, size = [], [], 0
        if parts:
            self._add(counts, parts, owners)
        return counts

    def _add(self, counts, parts, owners):
        stream = "\0".join(parts) + "\0"
        kinds = self.classes[np.frombuffer(stream.encode("utf-32-le"), np.uint32)]
        ends = np.cumsum([len(p) + 1 for p in parts]) - 1
        kinds[ends] = END
        begins = piece_starts(kinds, self.step, self.emit)
        begins[ends] = True  # closes the last piece of a part; weighs nothing itself
        at = np.flatnonzero(begins)
        edges, weights = at.tolist(), self.weights
        emitted = np.fromiter((weights[stream[a:b]] for a, b in zip(edges, edges[1:])),
                              np.int64, len(edges) - 1)
        emitted[kinds[at[:-1]] == END] = 0
        totals = np.concatenate([[0], np.cumsum(emitted), [0]])
        upto = totals[np.searchsorted(at, ends)]
        np.add.at(counts, owners, np.diff(upto, prepend=0))


def count_tokens(docs: DataFrame, vocabulary_path: str, id_column: str = "doc_id",
                 text_column: str = "text", limit: int = 512) -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8), ``n_tokens`` under the vocabulary,
    and ``over_limit`` (more than ``limit`` tokens).

    A null or empty text has 0 bytes and 0 tokens. Special strings inside a text count as one
    token each. Other columns are not read; rows with equal ids are counted one by one."""
    sent = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def count(batches):
        machine = CountingMachine(sent.value)
        for batch in batches:
            n_tokens = machine.count(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(n_tokens), pa.array(n_tokens > limit)],
                names=[id_column, "n_bytes", "n_tokens", "over_limit"])

    rows = docs.selectExpr(f"`{id_column}`", f"`{text_column}`",
                           f"coalesce(octet_length(`{text_column}`), 0L) AS n_bytes")
    kind = docs.schema[id_column].dataType.simpleString()
    return spread(rows).mapInArrow(
        count, f"`{id_column}` {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, to size a corpus before packing it."""
    return count_tokens(read_table(spark, tables_dir, "documents"), default_vocabulary())
