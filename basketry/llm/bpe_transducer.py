"""Byte-level BPE as a finite-state transducer, and a streaming decoder.

Two tokens may stand next to each other in an encoding exactly if encoding their joined
bytes gives the two back. With that, the last token of every prefix of a word is settled:
it is the token that ends there and fits the last token in front of it. A transducer state
is the last token written plus the bytes read since; it also knows the last token of every
prefix of those bytes. Once every position where a later token could still begin agrees on
the next token, that token is written and leaves the state, so the lookahead never exceeds
the longest token. States and transitions are built when a text first needs them.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from basketry.llm.word_cache import WordCache

MAX_TRANSITIONS = 200_000
OPENING_BYTES = 6
BLOCK_BYTES = 4096
NO_MERGE = 1 << 60
BYTES = [bytes((i,)) for i in range(256)]
TEXTS_PER_STEP = 256
NOTHING = -1


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: base64 bytes, a space and the id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BpeTransducer:
    """Encodes byte strings with merges given as token ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.written = {rank: rank.to_bytes(4, "little") for rank in ranks.values()}
        self.open_prefixes = {token[:i] for token in ranks for i in range(1, len(token))}
        self.fitting: dict[tuple[int, int], bool] = {}
        self.edges: dict[int, tuple[list, list]] = {}
        self._restart()

    def _restart(self) -> None:
        # A state: the bytes since the last token written, and every position in them where a
        # later token may begin, with the written token and those that lead there. The end
        # comes last.
        self.states: list[tuple[bytes, list]] = [(b"", [(0, (NOTHING,))])]
        self.numbers: dict[tuple[int, bytes], int] = {(NOTHING, b""): 0}
        self.moves: dict[int, tuple[int, bytes]] = {}
        self.endings: dict[int, bytes] = {}
        self.openings: dict[bytes, tuple[int, bytes]] = {}

    def _edges(self, token: int) -> tuple[list, list]:
        """What stands at the left and right end of a token while merges build it.

        Each entry is (bytes, rank that makes them, rank that merges them further).
        """
        data = self.token_bytes[token]
        parts, made = [data[i:i + 1] for i in range(len(data))], -1
        left, right = [(parts[0], -1)], [(parts[-1], -1)]
        while len(parts) > 1:
            made, at = min((self.ranks.get(a + b, NO_MERGE), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            if at == 0:
                left.append((parts[0], made))
            if at == len(parts) - 1:
                right.append((parts[-1], made))
        edges = self.edges[token] = tuple(
            [(part, since, until) for (part, since), (_, until) in zip(side, [*side[1:], (b"", NO_MERGE)])]
            for side in (left, right))
        return edges

    def _fits(self, left: int, right: int) -> bool:
        """Whether the second token may follow the first in an encoding.

        It may not if a merge across their border comes before one of its parts is merged
        away inside its own token; of equal merges the one further left comes first.
        """
        fits = True
        if left != NOTHING:
            ends = (self.edges.get(left) or self._edges(left))[1]
            starts = (self.edges.get(right) or self._edges(right))[0]
            for a, a_since, a_until in ends:
                for b, b_since, b_until in starts:
                    if b_since < a_until and a_since <= b_until:
                        rank = self.ranks.get(a + b)
                        if rank is not None and rank < a_until and rank <= b_until and rank > a_since and rank > b_since:
                            fits = False
        if len(self.fitting) > MAX_TRANSITIONS:
            self.fitting.clear()
        self.fitting[left, right] = fits
        return fits

    def _build(self, state: int, byte: int) -> tuple[int, bytes]:
        tail, live = self.states[state]
        tail += BYTES[byte]
        get, fitting, opens = self.ranks.get, self.fitting, self.open_prefixes
        for begin, path in live:
            token = get(tail[begin:])
            if token is not None:
                fits = fitting.get((path[-1], token))
                if fits or fits is None and self._fits(path[-1], token):
                    break
        live = [x for x in live if tail[x[0]:] in opens]
        live.append((len(tail), (*path, token)))

        # Write the next token once every live position follows it.
        out = b""
        while len(live[0][1]) > 1:
            first = live[0][1][1]
            if len(live) > 1 and any(path[1] != first for _, path in live):
                break
            out += self.written[first]
            length = len(self.token_bytes[first])
            tail = tail[length:]
            live = [(position - length, path[1:]) for position, path in live]
        key = (live[0][1][0], tail)
        number = self.numbers.get(key)
        if number is None:
            number = self.numbers[key] = len(self.states)
            self.states.append((tail, live))
        return number, out

    def _run(self, state: int, data: bytes) -> tuple[int, bytes]:
        moves, out = self.moves, b""
        for byte in data:
            move = moves.get(state << 8 | byte)
            if move is None:
                move = moves[state << 8 | byte] = self._build(state, byte)
            state, tokens = move
            if tokens:
                out += tokens
        return state, out

    def encode(self, data: bytes) -> bytes:
        """Token ids of one byte string, as little-endian 32-bit integers."""
        if len(self.moves) > MAX_TRANSITIONS:
            self._restart()
        opening = self.openings.get(data[:OPENING_BYTES])
        if opening is None:
            opening = self.openings[data[:OPENING_BYTES]] = self._run(0, data[:OPENING_BYTES])
        state, out = opening
        if len(data) > OPENING_BYTES:
            # Long words go through in blocks, so that joining their ids stays linear.
            blocks = [out]
            for at in range(OPENING_BYTES, len(data), BLOCK_BYTES):
                state, out = self._run(state, data[at:at + BLOCK_BYTES])
                blocks.append(out)
            out = b"".join(blocks)
        ending = self.endings.get(state)
        if ending is None:
            ending = self.endings[state] = b"".join(self.written[x] for x in self.states[state][1][-1][1][1:])
        return out + ending


class StreamDecoder:
    """Turns a stream of token ids into text, holding back an unfinished character.

    The state is the unfinished UTF-8 sequence at the end of what was read, at most three
    bytes. Bytes that can't belong to a character decode to U+FFFD.
    """

    def __init__(self, ranks: dict[bytes, int]):
        tokens = sorted(ranks.items(), key=lambda x: x[1])
        size = tokens[-1][1] + 1
        lengths = np.zeros(size, dtype=np.int64)
        lengths[[rank for _, rank in tokens]] = [len(token) for token, _ in tokens]
        self.lengths, self.starts = lengths, np.cumsum(lengths) - lengths
        self.data = np.frombuffer(b"".join(token for token, _ in tokens), np.uint8)
        self.pending = b""

    def to_bytes(self, ids: np.ndarray) -> bytes:
        length = self.lengths[ids]
        ends = np.cumsum(length)
        return self.data[np.repeat(self.starts[ids] - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)].tobytes()

    def feed(self, ids: np.ndarray) -> str:
        data = self.pending + self.to_bytes(ids)
        keep = 0
        for back in range(1, min(3, len(data)) + 1):
            byte = data[-back]
            if byte >= 0xC0:
                needed = 2 + (byte >= 0xE0) + (byte >= 0xF0)
                keep = back if back < needed else 0
            if byte < 0x80 or byte >= 0xC0:
                break
        self.pending = data[len(data) - keep:]
        return data[:len(data) - keep].decode("utf-8", "replace")

    def finish(self) -> str:
        rest, self.pending = self.pending.decode("utf-8", "replace"), b""
        return rest


_loaded: dict[str, tuple[WordCache, StreamDecoder]] = {}


def codec(path: str) -> tuple[WordCache, StreamDecoder]:
    """Encoder and decoder of a rank file, kept by the Python worker between tasks."""
    if path not in _loaded:
        ranks = read_ranks(path)
        transducer = BpeTransducer(ranks)
        _loaded[path] = (WordCache(lambda words: [transducer.encode(x.encode()) for x in words]),
                         StreamDecoder(ranks))
    return _loaded[path]


def ship_file(docs: DataFrame, path: str) -> str:
    """Send a small model file to every executor; returns the name tasks find it under."""
    docs.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                     with_text: bool = False) -> DataFrame:
    """Encode every whole text to token ids and decode the ids again, as a stream.

    Returns id, ids (array of int) and n_tokens, and, unless `with_text` asks for the decoded
    text itself, the SHA-256 of the ids (as little-endian 32-bit integers) and of the decoded
    bytes. A null text counts as empty and gives no ids. Rows are independent: repeated rows
    and ids give repeated results. Other columns of the input are ignored.
    """
    name = ship_file(docs, ranks_path)
    digest = "" if with_text else ", ids_sha256 string, decoded_sha256 string"
    schema = ("id long, ids array<int>, n_tokens long, decoded string" if with_text
              else "id long, n_tokens long" + digest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, decoder = codec(SparkFiles.get(name))
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_PER_STEP):
                part = batch.slice(at, TEXTS_PER_STEP)
                coded = encode([text or "" for text in part["text"].to_pylist()])
                ids = [np.frombuffer(x, "<u4") for x in coded]
                columns = [part["id"]]
                if with_text:
                    bounds = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
                    flat = np.concatenate(ids).astype(np.int32)
                    columns += [pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat)),
                                pa.array(np.diff(bounds).astype(np.int64)),
                                pa.array(["".join(stream(decoder, x)) for x in ids], pa.string())]
                else:
                    columns += [pa.array([len(x) for x in ids], pa.int64()),
                                pa.array([hashlib.sha256(x).hexdigest() for x in coded], pa.string()),
                                pa.array([_text_digest(stream(decoder, x)) for x in ids], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in schema.split(", ")])

    return docs.selectExpr(f"`{id_col}` as id", f"`{text_col}` as text").mapInArrow(run, schema) \
        .withColumnRenamed("id", id_col)


def stream(decoder: StreamDecoder, ids: np.ndarray, step: int = 1 << 16) -> Iterator[str]:
    """Decode ids in blocks, each to as much text as is complete by then."""
    for at in range(0, len(ids), step):
        yield decoder.feed(ids[at:at + step])
    yield decoder.finish()


def _text_digest(parts: Iterator[str]) -> str:
    digest = hashlib.sha256()
    for part in parts:
        digest.update(part.encode())
    return digest.hexdigest()
