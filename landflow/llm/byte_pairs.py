"""Byte-level BPE encoding and decoding, equal to that of the tiktoken library.

A text is cut into pre-tokens. A minimal perfect hash finds those that are a whole entry of
the vocabulary. The others are merged from single bytes: a heap holds the ranks of
neighbouring symbols, and links between the symbols close the gaps that merges leave.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landflow.llm.batches import in_small_batches

#: The split that :meth:`BytePairCodec.pre_tokens` carries out on whole arrays of characters.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LETTER, NUMBER, OTHER, WHITE = range(4)
#: Characters of text that are turned into ids at a time, and merged pre-tokens that a task remembers.
CHUNK_CHARS, CACHED_WORDS = 1_000_000, 1_000_000
#: Keys per bucket of the hash, and displacements that are tried at a time.
BUCKET_KEYS, TRIES = 3, 512
FACTOR, STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def character_kinds() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    import regex

    points = [i for i in range(0x110000) if not 0xD800 <= i < 0xE000]
    text, kinds = "".join(map(chr, points)), np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (WHITE, r"\s")):
        kinds[[ord(c) for c in regex.findall(pattern, text)]] = kind
    return kinds


def _spread(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * STEP
    return h ^ (h >> np.uint64(29))


class PerfectHash:
    """Gives each of n byte strings its own place from 0 to n - 1; other strings get any place."""

    def __init__(self, keys: Sequence[bytes]):
        self.longest = max(map(len, keys))
        self.powers = np.cumprod(np.full(self.longest + 1, FACTOR))
        lengths = np.array([len(k) for k in keys])
        h = self.digests(np.frombuffer(b"".join(keys), np.uint8), lengths)
        if len(np.unique(h)) < len(keys):
            raise ValueError("two keys share a digest")
        self.size, buckets = len(keys), len(keys) // BUCKET_KEYS + 1
        #: How far a bucket's keys are displaced; in a bucket of one key, -1 less its place.
        self.displaced = np.zeros(buckets, np.int64)
        bucket = (h % np.uint64(buckets)).astype(np.int64)
        members = np.split(h[np.argsort(bucket, kind="stable")], np.cumsum(np.bincount(bucket, minlength=buckets))[:-1])
        free = np.ones(self.size, bool)
        for b in sorted(range(buckets), key=lambda b: -len(members[b])):
            if len(members[b]) < 2:
                break
            tried = 0
            while True:
                places = np.sort(self._moved(members[b], np.arange(tried, tried + TRIES)[:, None]), 1)
                fits = np.flatnonzero(free[places].all(1) & (places[:, 1:] != places[:, :-1]).all(1))
                if len(fits):
                    break
                tried += TRIES
            self.displaced[b] = tried + fits[0]
            free[places[fits[0]]] = False
        alone = [b for b in range(buckets) if len(members[b]) == 1]
        self.displaced[alone] = -1 - np.flatnonzero(free)
        self.place_of_key = self.places(h)

    def digests(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """A digest of each of the strings that lie end to end in ``data``. None of them is empty."""
        starts = np.cumsum(lengths) - lengths
        at = np.minimum(np.arange(len(data)) - np.repeat(starts, lengths), self.longest)
        return _spread(np.add.reduceat((data + np.uint64(1)) * self.powers[at], starts))

    def _moved(self, h: np.ndarray, by: np.ndarray) -> np.ndarray:
        return (_spread(h + by.astype(np.uint64) * FACTOR) % np.uint64(self.size)).astype(np.int64)

    def places(self, h: np.ndarray) -> np.ndarray:
        by = self.displaced[(h % np.uint64(len(self.displaced))).astype(np.int64)]
        return np.where(by < 0, -1 - by, self._moved(h, by))


class BytePairCodec:
    """Encodes and decodes with one vocabulary of byte strings and their ranks, which are the ids."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([b]) not in ranks for b in range(256)):
            raise ValueError("every single byte needs a rank")
        self.ranks, keys = ranks, list(ranks)
        self.single = [ranks[bytes([b])] for b in range(256)]
        self.pairs = [[ranks.get(bytes([a, b])) for b in range(256)] for a in range(256)]
        self.kinds, self.hash = character_kinds(), PerfectHash(keys)
        #: Vocabulary in the order of the hash: ids, and the place of each entry's bytes.
        self.ids = np.zeros(len(keys), np.int32)
        self.ids[self.hash.place_of_key] = [ranks[k] for k in keys]
        self.starts, self.lengths = np.zeros(max(ranks.values()) + 1, np.int64), np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[[ranks[k] for k in keys]] = [len(k) for k in keys]
        self.bytes = np.frombuffer(b"".join(sorted(keys, key=ranks.get)), np.uint8)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self._forget()

    def _forget(self) -> None:
        self.words: dict[bytes, int] = {}
        self.word_ids, self.word_starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def merge(self, word: bytes) -> list[int]:
        """The ids of one pre-token: of all neighbouring symbols, those with the lowest rank merge first, from the left."""
        n, shift, rank_of, pairs = len(word), len(word).bit_length(), self.ranks.get, self.pairs
        ids: list[int | None] = [self.single[b] for b in word]
        best = [pairs[a][b] for a, b in zip(word, word[1:])]
        best.append(None)
        heap = [rank << shift | i for i, rank in enumerate(best) if rank is not None]
        heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while heap:
            entry = heappop(heap)
            rank = entry >> shift
            i = entry - (rank << shift)
            if best[i] != rank:
                continue
            gone = after[i]
            end = after[i] = after[gone]
            ids[i], ids[gone], best[gone] = rank, None, None
            if end < n:
                before[end] = i
                best[i] = found = rank_of(word[i:after[end]])
                if found is not None:
                    heappush(heap, found << shift | i)
            else:
                best[i] = None
            if i:
                i = before[i]
                best[i] = found = rank_of(word[i:end])
                if found is not None:
                    heappush(heap, found << shift | i)
        return [rank for rank in ids if rank is not None]

    def pre_tokens(self, points: np.ndarray, heads: np.ndarray) -> np.ndarray:
        """Marks the characters that begin a pre-token of :data:`PATTERN`. ``heads`` are the texts' first characters."""
        kinds = self.kinds[points]
        first = np.zeros(len(points), bool)
        first[heads] = True
        begins = first.copy()
        begins[1:] |= kinds[1:] != kinds[:-1]
        # The last white space before other text stands alone, or joins that text if it is a space.
        after_white = np.flatnonzero(begins & ~first & (kinds != WHITE))
        after_white = after_white[kinds[after_white - 1] == WHITE]
        begins[after_white - 1] = True
        begins[after_white[points[after_white - 1] == ord(" ")]] = False
        quotes = np.flatnonzero(begins & (points == ord("'")))
        padded = np.append(points, [0, 0])
        ends = np.append(first, [True, True])
        one = np.where(ends[quotes + 1], 0, padded[quotes + 1])
        two = np.where(ends[quotes + 1] | ends[quotes + 2], 0, padded[quotes + 2])
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.isin(one * 256 + two, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")])
        begins[quotes[short | long] + 1] = False
        following = np.concatenate([quotes[short] + 2, quotes[long] + 3])
        begins[following[following < len(points)]] = True
        return begins

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and the number of ids of each."""
        text = "".join(texts)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        counts = np.zeros(len(texts), np.int64)
        if not text:
            return np.zeros(0, np.int32), counts
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        heads = (np.cumsum(sizes) - sizes)[sizes > 0]
        begins = self.pre_tokens(points, heads)
        raw = text.encode()
        data, starts = np.frombuffer(raw, np.uint8), np.flatnonzero(begins)
        if len(data) > len(points):
            widths = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
            starts = (np.cumsum(widths) - widths)[starts]
        lengths = np.diff(np.append(starts, len(data)))
        entry, whole = self._whole(data, starts, lengths)
        missed = np.flatnonzero(~whole)
        number = self._merged([raw[a:b] for a, b in zip(starts[missed].tolist(), (starts + lengths)[missed].tolist())])
        width = np.ones(len(starts), np.int64)
        width[missed] = self.word_starts[number + 1] - self.word_starts[number]
        ids = np.repeat(self.ids[entry], width)
        ids[np.repeat(~whole, width)] = self.word_ids[ranges(self.word_starts[number], width[missed])]
        tokens = np.add.reduceat(begins, heads, dtype=np.int64)
        counts[sizes > 0] = np.add.reduceat(width, np.cumsum(tokens) - tokens)
        return ids, counts

    def _whole(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each pre-token's place in the vocabulary, and whether the entry there equals it byte for byte."""
        entry = self.hash.places(self.hash.digests(data, lengths))
        ids = self.ids[entry]
        whole = self.lengths[ids] == lengths
        likely = np.flatnonzero(whole)
        if len(likely):
            size = lengths[likely]
            same = data[ranges(starts[likely], size)] == self.bytes[ranges(self.starts[ids[likely]], size)]
            whole[likely] = np.logical_and.reduceat(same, np.cumsum(size) - size)
        return entry, whole

    def _merged(self, words: list[bytes]) -> np.ndarray:
        """Each word's number among the merged ones; words not met before are merged now."""
        if len(self.words) > CACHED_WORDS:
            self._forget()
        known = self.words
        numbers = np.fromiter(map(known.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.flatnonzero(numbers < 0)
        if len(unknown):
            met = [words[i] for i in unknown.tolist()]
            fresh = list(dict.fromkeys(met))
            known.update(zip(fresh, range(len(known), len(known) + len(fresh))))
            numbers[unknown] = list(map(known.__getitem__, met))
            merged = [self.merge(w) for w in fresh]
            self.word_ids = np.concatenate([self.word_ids, np.fromiter(chain.from_iterable(merged), np.int32)])
            self.word_starts = np.append(self.word_starts, self.word_starts[-1] + np.cumsum(list(map(len, merged))))
        return numbers

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all documents, end to end, and the number of bytes of each."""
        lengths = self.lengths[ids]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
        return self.bytes[ranges(self.starts[ids], lengths)], np.diff(ends)


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """The entries of a rank file; by default the multilingual one of the folder in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return {base64.b64decode(entry): int(rank) for entry, rank in map(bytes.split, file)}


#: The codec of this Python process, so that one task's merged words serve the next.
_CODECS: dict[tuple, BytePairCodec] = {}


def _of_this_process(codec: BytePairCodec) -> BytePairCodec:
    return _CODECS.setdefault((len(codec.bytes), hash(codec.bytes.tobytes())), codec)


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def encoder(codec: BytePairCodec):
    """Column function: text to the array of its ids. Null counts as empty, with none."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = _of_this_process(codec)
        for batch in batches:
            texts = pc.fill_null(batch, "")
            parts, at = [], 0
            chunk = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False)) // CHUNK_CHARS
            while at < len(texts):
                end = int(np.searchsorted(chunk, chunk[at], side="right"))
                parts.append(own.encode(texts[at:end].to_pylist()))
                at = end
            ids = np.concatenate([np.zeros(0, np.int32), *(ids for ids, _ in parts)])
            counts = np.concatenate([np.zeros(0, np.int64), *(counts for _, counts in parts)])
            yield pa.ListArray.from_arrays(pa.array(_offsets(counts)), pa.array(ids))

    return encode


def decoder(codec: BytePairCodec):
    """Column function: an array of ids to the bytes they stand for. Null stays null."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            counts = pc.fill_null(pc.list_value_length(batch), 0).to_numpy(zero_copy_only=False)
            data, sizes = codec.decode(batch.flatten().to_numpy(zero_copy_only=False), counts)
            buffers = [None, pa.py_buffer(_offsets(sizes)), pa.py_buffer(data)]
            yield pc.if_else(batch.is_null(), None, pa.Array.from_buffers(pa.binary(), len(batch), buffers))

    return decode


def encode_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """The documents with ``ids``, an array; a column of that name is replaced."""
    return in_small_batches(docs).withColumn("ids", encoder(codec)("text"))


def decode_documents(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encoded documents with ``decoded``, the bytes of their ``ids``."""
    return in_small_batches(encoded).withColumn("decoded", decoder(codec)("ids"))


def byte_pair_round_trip(spark: SparkSession, input_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode every document; number of ids, and digests of the ids and of the decoded bytes.

    Null texts count as empty and have no ids. Repeated rows give repeated results; an
    empty table gives none.
    """
    codec = BytePairCodec(read_ranks(ranks_path))
    docs = spark.read.parquet(f"{input_dir}/documents.parquet").select("doc_id", "text")
    both = decode_documents(encode_documents(docs, codec), codec)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
