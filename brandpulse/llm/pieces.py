"""SentencePiece BPE encoding and decoding, many words at a time.

A text is cut into chunks, each a run of blanks with the letters after it.
No piece of the vocabulary reaches over such a cut, so every chunk can be
encoded alone and each different chunk only once per task. All new chunks
are encoded together in one flat numpy array of symbols. Each round finds the
best pair of every chunk, merges it from left to right, and closes the gaps,
until no chunk has a pair left.

Null texts count as empty. An empty text gets only the end id.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brandpulse.llm.common import ragged, read, slices

BLANK = "▁"  # how the vocabulary writes a blank
CHUNK = re.compile(r" +[^ ]*")
NO_PAIR = np.iinfo(np.int32).max
# Chunks remembered per task before the memory is emptied.
REMEMBERED = 300_000


class PieceVocabulary:
    """Merge table and piece texts of a BPE model with byte fallback.

    The model must take texts as they are (identity normalisation), which
    is checked, as is that no piece holds a blank after another character.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.size = len(model)
        self.end_id = model.eos_id()
        pieces = [model.id_to_piece(i) for i in range(self.size)]
        special = [model.is_control(i) or model.is_unknown(i) for i in range(self.size)]
        self.byte_ids = np.zeros(256, np.int64)
        texts = []
        ids = {}
        for i, piece in enumerate(pieces):
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value] = i
                texts.append(bytes([value]))
            elif special[i]:
                texts.append(b"")
            else:
                ids[piece] = i
                texts.append(piece.replace(BLANK, " ").encode())
        if any(re.search(f"[^{BLANK}]{BLANK}", piece) for piece in ids):
            raise ValueError("a piece reaches over a word boundary")
        probe = " ﬁ½  　x "
        if model.decode(model.encode(probe)) != probe:
            raise ValueError("the model changes texts before it encodes them")
        by_score = sorted(ids.values(), key=lambda i: (-model.get_score(i), i))
        rank = np.full(self.size, NO_PAIR, np.int64)
        rank[by_score] = np.arange(len(by_score))
        self.piece_of_rank = np.array(by_score, np.int64)
        pairs = {}
        risky = np.zeros(self.size, bool)
        for piece, i in ids.items():
            for cut in range(1, len(piece)):
                left, right = ids.get(piece[:cut]), ids.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = rank[i]
                    for part, text in ((left, piece[:cut]), (right, piece[cut:])):
                        risky[part] |= len(text) > 1 and rank[part] > rank[i]
        self.risky = risky[self.piece_of_rank]
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in sorted(pairs)], np.int64)
        self.char_codes = np.array(sorted(ord(p) for p in ids if len(p) == 1), np.int64)
        self.char_ids = np.array([ids[chr(c)] for c in self.char_codes], np.int64)
        self.text_bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.text_lengths = np.array([len(t) for t in texts], np.int64)
        self.text_starts = np.cumsum(self.text_lengths) - self.text_lengths

    def symbols(self, chars: np.ndarray) -> np.ndarray:
        """Ids of characters; one the vocabulary lacks becomes size + code point."""
        at = np.minimum(np.searchsorted(self.char_codes, chars), len(self.char_codes) - 1)
        return np.where(self.char_codes[at] == chars, self.char_ids[at], self.size + chars)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the piece that two neighbours make; NO_PAIR if none."""
        keys = np.where((left < self.size) & (right < self.size), left * self.size + right, -1)
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_PAIR)

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks one after another, and the number of each chunk's ids."""
        joined = "".join(chunks).replace(" ", BLANK)
        symbol = self.symbols(np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.int64))
        chunk = np.repeat(np.arange(len(chunks)), [len(c) for c in chunks])
        pair = self._pairs_at(np.arange(len(symbol)), symbol, chunk)
        done_symbols, done_chunks = [], []
        while len(symbol):
            starts = np.flatnonzero(np.r_[True, chunk[1:] != chunk[:-1]])
            lengths = np.diff(np.r_[starts, len(chunk)])
            best = np.repeat(np.minimum.reduceat(pair, starts), lengths)
            open_ = best != NO_PAIR
            if not open_.all():
                done_symbols.append(symbol[~open_])
                done_chunks.append(chunk[~open_])
                symbol, chunk, pair, best = symbol[open_], chunk[open_], pair[open_], best[open_]
                if not len(symbol):
                    break
            at = self._merge_points(np.flatnonzero(pair == best), symbol, chunk, best)
            symbol[at] = self.piece_of_rank[best[at]]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            moved = at - np.arange(len(at))  # where the merged symbols are once the gaps are closed
            symbol, chunk, pair = symbol[keep], chunk[keep], pair[keep]
            stale = np.zeros(len(symbol), bool)
            stale[moved] = True
            stale[moved[moved > 0] - 1] = True
            changed = np.flatnonzero(stale)
            pair[changed] = self._pairs_at(changed, symbol, chunk)
        symbols = np.concatenate(done_symbols) if done_symbols else np.zeros(0, np.int64)
        chunk_of = np.concatenate(done_chunks) if done_chunks else np.zeros(0, np.int64)
        order = np.argsort(chunk_of, kind="stable")
        return self._with_bytes(symbols[order], chunk_of[order], len(chunks))

    def _pairs_at(self, at: np.ndarray, symbol: np.ndarray, chunk: np.ndarray) -> np.ndarray:
        after = np.minimum(at + 1, len(symbol) - 1)
        found = self.ranks(symbol[at], symbol[after])
        return np.where((after > at) & (chunk[at] == chunk[after]), found, NO_PAIR)

    def _merge_points(self, at, symbol, chunk, best) -> np.ndarray:
        """Of each chunk's best pairs, those to merge now.

        Of pairs that overlap, every second one goes. Merging all equal
        pairs at once gives what merging one after another gives, unless a
        merge makes a pair that ranks before the rest: then only the first goes.
        """
        run = np.r_[True, np.diff(at) != 1]
        at = at[(at - np.maximum.accumulate(np.where(run, at, 0))) % 2 == 0]
        first = np.r_[True, chunk[at][1:] != chunk[at][:-1]]
        check = np.flatnonzero(self.risky[best[at]] & ~(first & np.r_[first[1:], True]))
        if len(check):
            c = at[check]
            merged = self.piece_of_rank[best[c]]
            before = np.maximum(c - 1, 0)
            left = np.where(np.isin(c - 2, at), merged, symbol[before])
            left_rank = np.where((c > 0) & (chunk[before] == chunk[c]), self.ranks(left, merged), NO_PAIR)
            after = np.minimum(c + 2, len(symbol) - 1)
            right_rank = np.where((c + 2 < len(symbol)) & (chunk[after] == chunk[c]), self.ranks(merged, symbol[after]), NO_PAIR)
            upset = np.unique(chunk[c[np.minimum(left_rank, right_rank) < best[c]]])
            at = at[first | ~np.isin(chunk[at], upset)]
        return at

    def _with_bytes(self, symbols, chunk_of, n_chunks) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters the vocabulary lacks by the ids of their UTF-8 bytes."""
        unknown = np.flatnonzero(symbols >= self.size)
        if len(unknown):
            encoded = [chr(c).encode() for c in symbols[unknown] - self.size]
            lengths = np.ones(len(symbols), np.int64)
            lengths[unknown] = [len(b) for b in encoded]
            is_byte = np.repeat(symbols >= self.size, lengths)
            symbols, chunk_of = np.repeat(symbols, lengths), np.repeat(chunk_of, lengths)
            symbols[is_byte] = self.byte_ids[np.frombuffer(b"".join(encoded), np.uint8)]
        return symbols, np.bincount(chunk_of, minlength=n_chunks)

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> list[str]:
        """Texts of id lists that lie one after another in ``ids``.

        The blank that encoding puts first is taken off; bytes that are not
        UTF-8 become U+FFFD each.
        """
        sizes = self.text_lengths[ids]
        data = self.text_bytes[ragged(self.text_starts[ids], sizes)].tobytes()
        ends = np.r_[0, np.cumsum(sizes)][np.cumsum(lengths)]
        texts, start = [], 0
        for end in ends.tolist():
            raw = data[start + (data[start:start + 1] == b" " and end > start) : end]
            texts.append(_utf8(raw))
            start = end
        return texts


def _utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError as error:
        return raw[: error.start].decode() + "�" + _utf8(raw[error.start + 1 :])


class ChunkMemory:
    """Ids of the chunks a task has met, so that each is encoded once."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary = vocabulary
        self.clear()

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.lengths = np.zeros(0, np.int64)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, end ids included, and their counts."""
        if len(self.index) > REMEMBERED:
            self.clear()
        chunks: list[str] = []
        counts = []
        for text in texts:
            found = CHUNK.findall(" " + text.replace(BLANK, " ")) if text else []
            chunks += found
            counts.append(len(found))
        new = [c for c in dict.fromkeys(chunks) if c not in self.index]
        if new:
            ids, lengths = self.vocabulary.encode_chunks(new)
            self.index.update(zip(new, range(len(self.lengths), len(self.lengths) + len(new))))
            self.ids = np.r_[self.ids, ids.astype(np.int32)]
            self.lengths = np.r_[self.lengths, lengths]
        starts = np.cumsum(self.lengths) - self.lengths
        used = np.fromiter(map(self.index.__getitem__, chunks), np.int64, len(chunks))
        ids = self.ids[ragged(starts[used], self.lengths[used])]
        ends = np.r_[0, np.cumsum(self.lengths[used])][np.cumsum(np.array(counts, np.int64))]
        return np.insert(ids, ends, self.vocabulary.end_id), np.diff(np.r_[0, ends]) + 1


def encode_documents(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """All columns of ``docs``, with ``token_ids`` and ``decoded_text`` added.

    ``token_ids`` ends with the end id; ``decoded_text`` is what these ids
    decode to. Columns of these names in ``docs`` are replaced. Rows are
    encoded where they are, without a shuffle.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(PieceVocabulary(model_file))  # of fixed size
    docs = docs.drop("token_ids", "decoded_text")
    at = docs.columns.index(text)
    schema = T.StructType(list(docs.schema.fields))
    schema = schema.add("token_ids", T.ArrayType(T.IntegerType())).add("decoded_text", T.StringType())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = ChunkMemory(vocabulary.value)
        for batch in batches:
            texts = batch.column(at).to_pylist()
            for start, end in slices(texts):
                ids, lengths = memory.encode(texts[start:end])
                lists = pa.ListArray.from_arrays(np.r_[0, np.cumsum(lengths)].astype(np.int32), pa.array(ids.astype(np.int32)))
                decoded = pa.array(vocabulary.value.decode(ids, lengths), batch.schema.field(at).type)
                columns = [c.slice(start, end - start) for c in batch.columns]
                yield pa.RecordBatch.from_arrays([*columns, lists, decoded], schema.names)

    return docs.mapInArrow(encode, schema)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    encoded = encode_documents(read(spark, folder, "documents").select("doc_id", "text"), default_model())
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )
