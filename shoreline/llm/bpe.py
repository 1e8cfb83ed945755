"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

Every prefix of a word has one valid encoding, and so one last token. For each prefix,
an automaton over the vocabulary names the tokens that end there; the one that is
compatible with the last token of what stands before it is the prefix's last token.
Following these tokens back from the word's end gives the ids that merging would give.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreline.llm.arrow import with_arrow_columns, worker_cache
from shoreline.llm.hashing import slices, text_buffer
from shoreline.llm.segments import BATCH_BYTES, Pieces, SegmentMemo, distinct_segments

#: The split pattern of byte-level vocabularies: contractions, then words, numbers and signs, each with a space before it, then white space.
WORD = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_LAST = 1 << 60
#: What stands before a word, and at a prefix that has no encoding.
_START, _NONE = -2, -1
#: Memory for the segments that an encoder remembers; words, and pairs of tokens that fit or not, that it remembers, at most; bytes of text that it takes at once.
AMPLE, LEAN = (150_000_000, 1 << 18, 1 << 20, BATCH_BYTES), (4_000_000, 1 << 14, 1 << 16, 250_000)


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class Neighbours(dict[int, bool]):
    """For each token on the left, whether merging leaves ``token`` beside it; found out when first asked."""

    __slots__ = ("encoder", "token")

    def __init__(self, encoder: PrefixEncoder, token: int):
        self.encoder, self.token = encoder, token

    def __missing__(self, left: int) -> bool:
        fits = left == _START or left != _NONE and self.encoder.compatible(left, self.token)
        if self.encoder.room:
            self.encoder.room -= 1
            self[left] = fits
        return fits


class PrefixEncoder:
    """Encodes by the vocabulary and merges of a byte-level BPE definition.

    A ``lean`` one remembers less and takes less text at once; its ids are the same.
    """

    def __init__(self, definition: str, lean: bool = False):
        room, words, self.room, self.at_once = LEAN if lean else AMPLE
        spec = json.loads(definition)
        model = spec["model"]
        self.ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.letters = byte_letters()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        ids = self.ids
        #: Rank of each merge; for each merged token its parts and the rank at which it comes about.
        self.rank = {(ids[a], ids[b]): r for r, (a, b) in reversed(list(enumerate(pairs)))}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for r, (a, b) in enumerate(pairs):
            self.parts.setdefault(ids[a + b], (ids[a], ids[b], r))
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            if len(token) == 1 or i in self.parts:
                self.automaton.add_word(token, (i, len(token), Neighbours(self, i)))
        self.automaton.make_automaton()
        #: Words repeat between segments, with other signs around them.
        self.packed = lru_cache(maxsize=words)(self._packed)
        unletter = {c: b for b, c in self.letters.items()}
        self.bytes_of = {i: bytes(unletter[c] for c in t) if all(c in unletter for c in t) else t.encode() for t, i in ids.items()}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self.token_bytes = Pieces([self.bytes_of.get(i, b"") for i in range(max(self.bytes_of) + 1)], np.uint8)
        self.special_bytes = re.compile(b"|".join(re.escape(t.encode()) for t in sorted(self.special, key=len, reverse=True))) if self.special else None
        self.memo = SegmentMemo(self.segments, room=room)

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stand at one edge of ``token`` while it is merged, each with the rank that ends it."""
        edge, until = [(token, _LAST)], _LAST
        while token in self.parts:
            until = self.parts[token][2]
            token = self.parts[token][side]
            edge.append((token, until))
        return edge

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves ``left`` and ``right`` side by side.

        They are not if, at some time, what stands at the seam merges over it before
        either side grows. Of equal ranks, the merge further left comes first.
        """
        for a, a_until in self._edge(left, 1):
            for b, b_until in self._edge(right, 0):
                r = self.rank.get((a, b))
                if r is not None and r < a_until and r <= b_until:
                    return False
        return True

    def word(self, word: str) -> list[int]:
        """Ids of one word, given in byte letters."""
        last = [_START] + [_NONE] * len(word)
        found = -1
        for end, (token, size, fits) in self.automaton.iter(word):
            if end != found and fits[last[end + 1 - size]]:
                last[end + 1], found = token, end
        out, at = [], len(word)
        while at:
            out.append(last[at])
            at -= len(self.bytes_of[last[at]])
        return out[::-1]

    def _packed(self, word: str) -> bytes:
        """Ids of one word of a text, as 32-bit integers in a row."""
        return array("i", self.word(word.encode().decode("latin-1").translate(self.letters))).tobytes()

    def segments(self, texts: list[str]) -> list[bytes]:
        """Ids of each segment, as 32-bit integers in a row."""
        special, packed = self.special, self.packed
        return [array("i", [special[t]]).tobytes() if t in special else b"".join(map(packed, WORD.findall(t))) for t in texts]

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of a run of texts on end, and where each text's ids start; the end of all comes last."""
        data, offsets = text_buffer(texts)
        for a, b in slices(offsets, self.at_once):
            segments, which, first = distinct_segments(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], self.special_bytes)
            ids, edges = Pieces(self.memo.values(segments), np.int32).joined(which)
            yield ids, edges[first]

    def decode(self, ids: np.ndarray, edges: np.ndarray) -> list[str]:
        """The text of each run of ``ids`` between two ``edges``."""
        data, starts = self.token_bytes.joined(ids)
        ends = starts[edges]
        return [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]


@worker_cache
def load_encoder(definition: str, lean: bool = False) -> PrefixEncoder:
    return PrefixEncoder(definition, lean)


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text", decoded: bool = False, keep: bool = True) -> DataFrame:
    """``docs`` with ``token_ids``: the ids of the whole of each text.

    ``tokenizer_file`` defines a byte-level BPE vocabulary. Its special tokens are taken
    where their strings occur; none are added. A null or empty text has an empty list.
    With ``decoded``, ``decoded_text`` holds what the ids decode to, as in ``decode_ids``, made
    by the same Python worker. Existing columns of these names are replaced. ``keep`` lets
    workers hold the vocabulary and what they remember from task to task, some 400 MB each; without
    it they also remember less meanwhile.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def encode(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        encoder = load_encoder(definition.value, not keep)
        ids, sizes, back = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)], []
        for found, edges in encoder.encode(batch.column(batch.schema.get_field_index(text))):
            ids.append(found)
            sizes.append(np.diff(edges))
            if decoded:
                back += encoder.decode(found, edges)
        offsets = np.cumsum(np.concatenate(sizes)).astype(np.int32)
        made = {"token_ids": pa.ListArray.from_arrays(offsets, np.concatenate(ids))}
        return made | ({"decoded_text": pa.array(back, pa.string())} if decoded else {})

    return with_arrow_columns(docs, "token_ids array<int>" + ", decoded_text string" * decoded, encode, keep)


def decode_ids(docs: DataFrame, tokenizer_file: str, ids: str = "token_ids") -> DataFrame:
    """``docs`` with ``decoded_text``: the text that each list of ids stands for.

    Bytes that are not UTF-8 become replacement characters; a null list gives an empty
    text. An existing ``decoded_text`` is replaced.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def decode(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        lists = batch.column(batch.schema.get_field_index(ids))
        edges = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))]).astype(np.int64)
        return {"decoded_text": pa.array(load_encoder(definition.value).decode(lists.flatten().to_numpy(), edges), pa.string())}

    return with_arrow_columns(docs, "decoded_text string", decode)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's token count, and digests of its ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_texts(docs, file, decoded=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )
