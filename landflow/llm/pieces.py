"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

Pieces never reach across a space, so each distinct word of a batch is encoded once.
All words lie end to end in flat arrays of symbols. A round finds every word's best
pair, merges its occurrences from the left, and closes the gaps; words without a
mergeable pair leave the arrays. The results equal those of the sentencepiece library.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landflow.llm.batches import in_small_batches

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
NO_PAIR = np.iinfo(np.int64).max
#: Words that a task remembers before it starts anew.
CACHED_WORDS = 200_000
#: Characters of text that are turned into ids at a time.
CHUNK_CHARS = 2_000_000


def _one_byte(error: UnicodeDecodeError):
    return "�", error.start + 1


codecs.register_error("replace_each_byte", _one_byte)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class PieceCodec:
    """Encodes and decodes with one BPE model that has an identity normaliser and byte fallback."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        norm = proto.normalizer_spec
        kinds = {p.type for p in proto.pieces}
        if (norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.add_dummy_prefix
                or proto.trainer_spec.model_type != 2 or not kinds <= {NORMAL, UNKNOWN, CONTROL, BYTE}):
            raise ValueError("only BPE models with an identity normaliser, a leading space and byte fallback")
        self.begin, self.end = proto.trainer_spec.bos_id, proto.trainer_spec.eos_id
        self._surfaces(proto)
        self._merges(proto)
        self._forget()

    def _surfaces(self, proto) -> None:
        surfaces = []
        self.byte_ids = np.zeros(256, np.int64)
        for i, p in enumerate(proto.pieces):
            if p.type == BYTE:
                value = int(p.piece[3:5], 16)
                self.byte_ids[value] = i
                surfaces.append(bytes([value]))
            elif p.type == UNKNOWN:
                surfaces.append(proto.trainer_spec.unk_surface.encode())
            else:
                surfaces.append(b"" if p.type == CONTROL else p.piece.replace(SPACE, " ").encode())
        self.surface_bytes = np.frombuffer(b"".join(surfaces), np.uint8)
        self.surface_lengths = np.array([len(s) for s in surfaces])
        self.surface_starts = np.cumsum(self.surface_lengths) - self.surface_lengths
        self.spaced = np.array([p.type == NORMAL and p.piece[0] == SPACE for p in proto.pieces])
        self.control = np.array([p.type == CONTROL for p in proto.pieces])

    def _merges(self, proto) -> None:
        """Symbols are piece ids; characters found only inside longer pieces get ids beyond them."""
        ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        scores = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        if any(SPACE in p.lstrip(SPACE) for p in ids):
            raise ValueError("a piece reaches across a space")
        self.pieces = len(proto.pieces)
        symbols = dict(ids)
        for c in sorted({c for p in ids for c in p}):
            symbols.setdefault(c, len(symbols) + self.pieces)
        self.chars = np.full(0x110000, -1, np.int64)
        for s, i in symbols.items():
            if len(s) == 1:
                self.chars[ord(s)] = i
        order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        ranks = {p: order[s] for p, s in scores.items()}
        self.width = max(symbols.values()) + 1
        found = {}
        early = np.zeros(self.width, bool)
        joints = set()
        for p, i in ids.items():
            joints.update(p[k:k + 2] for k in range(len(p) - 1))
            for k in range(1, len(p)):
                left, right = p[:k], p[k:]
                if left in symbols and right in symbols:
                    found[symbols[left] * self.width + symbols[right]] = (ranks[p], i)
                    for part in (left, right):
                        if part in ranks and ranks[p] <= ranks[part]:
                            early[ids[part]] = True
        #: A merge into one of these can open a pair at least as good, so its word merges one pair a round.
        self.early = early
        keys = sorted(found)
        self.pair_keys = np.array(keys, np.int64)
        self.pair_ranks = np.array([found[k][0] for k in keys], np.int64)
        self.pair_ids = np.array([found[k][1] for k in keys], np.int64)
        self.joint_keys = np.sort(np.array([symbols[a] * self.width + symbols[b] for a, b in joints], np.int64))

    def _forget(self) -> None:
        self.words: dict[str, int] = {}
        self.word_ids = [np.zeros(0, np.int32)]
        self.word_lengths = [np.zeros(0, np.int64)]

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = np.where((left < 0) | (right < 0), -1, left * self.width + right)
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        hit = self.pair_keys[at] == key
        return np.where(hit, self.pair_ranks[at], NO_PAIR), self.pair_ids[at]

    def encode_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, each with one space before it, end to end; and the number of ids per word."""
        text = "".join([SPACE + w for w in words]).replace(" ", SPACE)
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        lengths = np.fromiter((len(w) + 1 for w in words), np.int64, len(words))
        word = np.repeat(np.arange(len(words)), lengths)
        first = self.chars[points]
        out = first.copy()
        # No piece spans two characters that never meet inside one: cut there, so long words stay short.
        joint = first[:-1] * self.width + first[1:]
        near = np.minimum(np.searchsorted(self.joint_keys, joint), len(self.joint_keys) - 1)
        cut = (word[1:] != word[:-1]) | (self.joint_keys[near] != joint) | (first[:-1] < 0) | (first[1:] < 0)
        part = np.concatenate([[0], np.cumsum(cut)])
        at, symbol = np.arange(len(points)), first
        rank = np.full(len(points), NO_PAIR)
        merged = np.zeros(len(points), np.int64)
        rank[:-1], merged[:-1] = self._pairs(symbol[:-1], symbol[1:])
        rank[:-1][cut] = NO_PAIR
        while True:
            starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            counts = np.diff(np.append(starts, len(part)))
            best = np.minimum.reduceat(rank, starts)
            live = np.repeat(best < NO_PAIR, counts)
            if not live.all():
                at, symbol, part, rank, merged = (x[live] for x in (at, symbol, part, rank, merged))
                if not len(at):
                    break
                counts, best = counts[best < NO_PAIR], best[best < NO_PAIR]
                starts = np.cumsum(counts) - counts
            chosen = np.flatnonzero(rank == np.repeat(best, counts))
            heads = np.concatenate([[True], part[chosen[1:]] != part[chosen[:-1]]])
            single = self.early[merged[chosen[heads]]]
            chosen = chosen[heads | ~np.repeat(single, np.diff(np.append(np.flatnonzero(heads), len(chosen))))]
            # Of pairs that overlap, every second one merges, from the left.
            begins = np.concatenate([[True], chosen[1:] != chosen[:-1] + 1])
            run = np.maximum.accumulate(np.where(begins, np.arange(len(chosen)), 0))
            chosen = chosen[(np.arange(len(chosen)) - run) % 2 == 0]
            symbol[chosen] = merged[chosen]
            out[at[chosen]] = symbol[chosen]
            out[at[chosen + 1]] = -2
            stays = np.ones(len(at), bool)
            stays[chosen + 1] = False
            fresh = (np.cumsum(stays) - 1)[chosen]
            at, symbol, part, rank, merged = (x[stays] for x in (at, symbol, part, rank, merged))
            again = np.unique(np.concatenate([fresh, fresh[fresh > 0] - 1]))
            rank[again] = NO_PAIR
            again = again[again < len(at) - 1]
            again = again[part[again] == part[again + 1]]
            rank[again], merged[again] = self._pairs(symbol[again], symbol[again + 1])
        kept = out != -2
        return self._with_bytes(out[kept], points[kept], word[kept], len(words))

    def _with_bytes(self, ids, points, word, n_words) -> tuple[np.ndarray, np.ndarray]:
        """Characters that are no piece become one id for each of their bytes."""
        lost = np.flatnonzero((ids < 0) | (ids >= self.pieces))
        if len(lost):
            raw = [chr(points[i]).encode() for i in lost]
            sizes = np.ones(len(ids), np.int64)
            sizes[lost] = [len(r) for r in raw]
            ids, word = np.repeat(ids, sizes), np.repeat(word, sizes)
            begins = (np.cumsum(sizes) - sizes)[lost]
            ids[_ranges(begins, sizes[lost])] = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        return ids.astype(np.int32), np.bincount(word, minlength=n_words)

    def _look_up(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Each text as the numbers of its words; words not met before are encoded."""
        if len(self.words) > CACHED_WORDS:
            self._forget()
        split = []
        for t in texts:
            t = t.replace(SPACE, " ")
            if not t:
                split.append([])
            elif "  " in t or t[0] == " " or t[-1] == " ":
                split.append([w[1:] for w in re.findall(" +[^ ]*", " " + t)])
            else:
                split.append(t.split(" "))
        known = self.words
        fresh = list({w for words in split for w in words if w not in known})
        if fresh:
            known.update(zip(fresh, range(len(known), len(known) + len(fresh))))
            ids, lengths = self.encode_words(fresh)
            self.word_ids = [np.concatenate([*self.word_ids, ids])]
            self.word_lengths = [np.concatenate([*self.word_lengths, lengths])]
        return [np.fromiter(map(known.__getitem__, words), np.int64, len(words)) for words in split]

    def count(self, texts: Sequence[str]) -> list[int]:
        """The number of ids of every text, without begin and end ids."""
        return [int(self.word_lengths[0][index].sum()) for index in self._look_up(texts)]

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The ids of every text, with begin and end ids."""
        numbers, out = self._look_up(texts), []
        lengths = self.word_lengths[-1]
        starts = np.cumsum(lengths) - lengths
        for index in numbers:
            body = self.word_ids[0][_ranges(starts[index], lengths[index])]
            out.append(np.concatenate([[self.begin], body, [self.end]]).astype("<u4"))
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of one document's ids; bytes that form no character become U+FFFD each."""
        ids = np.asarray(ids, np.int64)
        ids = ids[~self.control[ids]]
        text = self.surface_bytes[_ranges(self.surface_starts[ids], self.surface_lengths[ids])].tobytes()
        if len(ids) and self.spaced[ids[0]]:
            text = text[1:]
        return text.decode("utf-8", "replace_each_byte")


def read_model(spark: SparkSession, path: str | None = None) -> bytes:
    """The model file's bytes; by default that of the folder in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _chunks(texts: pd.Series) -> Iterator[pd.Series]:
    sizes = texts.str.len().cumsum() // CHUNK_CHARS
    return (part for _, part in texts.groupby(sizes.to_numpy(), sort=True))


def encoder(model: bytes):
    """Column function: text to its ids, packed as little-endian unsigned 32-bit integers. Null counts as empty."""

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = PieceCodec(model)
        for texts in batches:
            texts = texts.fillna("")
            yield pd.Series([i.tobytes() for part in _chunks(texts) for i in codec.encode(part.tolist())], dtype=object)

    return encode


def decoder(model: bytes):
    """Column function: packed ids to their text. Null stays null."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = PieceCodec(model)
        for packed in batches:
            yield pd.Series([None if p is None else codec.decode(np.frombuffer(p, "<u4")) for p in packed], dtype=object)

    return decode


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """The documents with ``ids``, packed; a column of that name is replaced."""
    return in_small_batches(docs).withColumn("ids", encoder(model)("text"))


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """Encoded documents with ``decoded``, the text of their ``ids``."""
    return in_small_batches(encoded).withColumn("decoded", decoder(model)("ids"))


def token_round_trip(spark: SparkSession, input_dir: str, model_path: str | None = None) -> DataFrame:
    """Encode and decode every document; token count and digests of the ids and of the decoded text.

    Null texts count as empty, which gives the begin and end ids alone. Repeated
    rows give repeated results; an empty table gives none.
    """
    model = read_model(spark, model_path)
    docs = spark.read.parquet(f"{input_dir}/documents.parquet").select("doc_id", "text")
    both = decode_documents(encode_documents(docs, model), model)
    return both.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
