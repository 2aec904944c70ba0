"""Alignment of two tokenizers over the same texts.

Both tokenizers cut a text's bytes, so a token of one covers, overlaps or equals
tokens of the other.  Each batch of texts is encoded by both; an as-of merge,
keyed by document, finds for every token the other side's token in which it
starts.  Both directions together are all overlaps, and places where tokens of
both sides end cut the text into groups that mean the same bytes.

How many documents link two token ids is counted over the whole corpus.  Texts
are handled in slices of about a megabyte: a slice asks for the count of each of
its id pairs once, so pairs that stand in every document cost one row a slice.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chorus.llm.stage import stored

#: Texts are aligned in slices of about this many bytes; only a longer single text makes a longer slice.
SLICE_BYTES = 1 << 20

#: A Python worker remembers the tokens of so many words.
KNOWN_WORDS = 1 << 17

#: An id pair is one number: the first id times this, plus the second.
IDS = 1 << 20


def _byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones as themselves, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(0x100 + k): byte for k, byte in enumerate(other)}


class ByteTokenizer:
    """A byte-level BPE tokenizer from the content of its JSON file."""

    def __init__(self, content: bytes):
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_buffer(content)
        self.model.encode_special_tokens = True
        letters = _byte_letters()
        added = {entry["content"] for entry in json.loads(content).get("added_tokens", [])}
        vocabulary = self.model.get_vocab()
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self.bytes[number] = token.encode() if token in added else bytes(letters[letter] for letter in token)

    def encode(self, words: list[str]) -> list[list[int]]:
        ids = []
        # What the library returns for a word is many times as large as the word.
        for row in range(0, len(words), 4096):
            ids += [found.ids for found in self.model.encode_batch_fast(words[row : row + 4096], add_special_tokens=False)]
        return ids


class PieceTokenizer:
    """A SentencePiece tokenizer from the content of its model file; it puts a space before a text itself."""

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=content)
        self.bytes = []
        for number in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(number)
            byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
            self.bytes.append(bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode())

    def encode(self, words: list[str]) -> list[list[int]]:
        return self.model.encode([word[1:] for word in words], num_threads=1)


def _joins_words(tokens: list[bytes]) -> bool:
    """Whether a token has a space after a visible character, so that words can't be encoded one by one."""
    return any(re.search(r"\S ", token.decode(errors="replace")) for token in tokens)


def _word_starts(data: np.ndarray, offsets: np.ndarray, whole: bool) -> np.ndarray:
    """Where each text begins and, unless ``whole``, each space between a visible character and more text."""
    begins = np.zeros(len(data), bool)
    if not whole:
        before = data[:-1]
        visible = (before > 0x20) & (before < 0x7F)
        # The second byte of characters from U+00C0 to U+07FF; none of these is white space.
        visible[1:] |= (before[1:] >= 0x80) & (before[:-1] >= 0xC3) & (before[:-1] <= 0xDF)
        begins[1:] = (data[1:] == 0x20) & visible
        begins[offsets[1:] - 1] = False
    begins[offsets[:-1]] = True
    return np.flatnonzero(begins)


class Words:
    """Encodes words with both tokenizers and remembers the tokens of the first ``KNOWN_WORDS``."""

    def __init__(self, first: ByteTokenizer, second: PieceTokenizer):
        self.sides = (first, second)
        if max(len(side.bytes) for side in self.sides) > IDS:
            raise ValueError(f"a vocabulary has more than {IDS} tokens")
        self.whole = any(_joins_words(side.bytes) for side in self.sides)
        self.written = [pa.array(side.bytes, pa.large_binary()) for side in self.sides]
        self.sizes = [pc.binary_length(written).to_numpy() for written in self.written]
        self.places: dict[str, int] = {}
        self.exact = np.empty(0, bool)
        self.ids = [np.empty(0, np.int32) for _ in self.sides]
        self.lengths = [np.empty(0, np.int32) for _ in self.sides]

    def _gives_back(self, k: int, ids: np.ndarray, lengths: np.ndarray, words: list[str]) -> np.ndarray:
        """Whether the bytes of one side's tokens are those of each word."""
        text = "".join(words).encode()
        if len(ids) and self.written[k].take(pa.array(ids)).buffers()[2].to_pybytes() == text:
            ends = np.append(0, np.cumsum(self.sizes[k][ids]))[np.cumsum(lengths)]
            if (np.diff(ends, prepend=0) == [len(word.encode()) for word in words]).all():
                return np.ones(len(words), bool)
        tokens, ends = self.sides[k].bytes, np.cumsum(lengths).tolist()
        ids = ids.tolist()
        return np.array([
            b"".join([tokens[i] for i in ids[begin:end]]) == word.encode()
            for begin, end, word in zip([0, *ends], ends, words, strict=False)], bool)

    def look_up(self, words: list[str]) -> np.ndarray:
        """The place of each word, at which ``exact`` says whether both sides' tokens give back its bytes.

        Places of words that aren't remembered hold until the next call.
        """
        known = len(self.places)
        self.exact = self.exact[:known]
        for k, lengths in enumerate(self.lengths):
            self.lengths[k] = lengths[:known]
            self.ids[k] = self.ids[k][: int(self.lengths[k].sum())]
        places = np.fromiter((self.places.get(word, -1) for word in words), np.int64, len(words))
        unknown = np.flatnonzero(places < 0)
        if len(unknown):
            new = [words[row] for row in unknown.tolist()]
            places[unknown] = np.arange(known, known + len(new))
            exact = np.ones(len(new), bool)
            for k, side in enumerate(self.sides):
                found = side.encode(new)
                lengths = np.fromiter(map(len, found), np.int32, len(new))
                ids = np.fromiter(chain.from_iterable(found), np.int32, int(lengths.sum()))
                exact &= self._gives_back(k, ids, lengths, new)
                self.ids[k], self.lengths[k] = np.append(self.ids[k], ids), np.append(self.lengths[k], lengths)
            self.exact = np.append(self.exact, exact)
            self.places.update(zip(new[: max(KNOWN_WORDS - known, 0)], range(known, KNOWN_WORDS), strict=False))
        return places

    def tokens(self, side: int, places: np.ndarray, docs: np.ndarray) -> pd.DataFrame:
        """(start, doc, id) of one side's tokens of words that follow each other; ``docs``: the document of each."""
        lengths, sizes = self.lengths[side], self.sizes[side]
        begins = np.cumsum(lengths, dtype=np.int64) - lengths
        counts = lengths[places]
        shift = begins[places] - (np.cumsum(counts, dtype=np.int64) - counts)
        ids = self.ids[side][np.arange(int(counts.sum())) + np.repeat(shift, counts)]
        size = sizes[ids]
        return pd.DataFrame({"start": np.cumsum(size, dtype=np.int64) - size, "doc": np.repeat(docs, counts), "id": ids}, copy=False)


_words: dict[bytes, Words] = {}


def _known_words(first: bytes, second: bytes) -> Words:
    """The words that earlier tasks of this process met, too, as long as the tokenizers stay the same."""
    key = hashlib.sha256(first + second).digest()
    if key not in _words:
        _words.clear()
        _words[key] = Words(ByteTokenizer(first), PieceTokenizer(second))
    return _words[key]


def _covering(tokens: pd.DataFrame, others: pd.DataFrame) -> np.ndarray:
    """For each token the row of the other side's token in which it starts."""
    others = others[["start", "doc"]].assign(row=np.arange(len(others)))
    return pd.merge_asof(tokens[["start", "doc"]], others, on="start", by="doc")["row"].to_numpy()


def _group_hashes(ids: list[np.ndarray], groups: list[np.ndarray], firsts: list[np.ndarray], n_tokens: np.ndarray) -> list[str]:
    """SHA-256 per document of its groups written as ``a1,a2|b1;a3|b2,b3``, and '' without tokens.

    ``ids`` and ``groups`` are those of both sides' tokens, ``firsts`` the rows
    at which groups begin, ``n_tokens`` the tokens of both sides per document.
    """
    size = int(max(side.max() for side in ids)) + 1
    written = pa.array([f"{number}{mark}" for mark in ",|;" for number in range(size)], pa.large_string())
    order = np.empty(len(ids[0]) + len(ids[1]), np.int32)
    # A token is written after its own side's earlier ones and the other side's: of earlier groups for A, of its own too for B.
    for side, before in ((0, firsts[1]), (1, np.append(firsts[0][1:], len(ids[0])))):
        marked = ids[side].astype(np.int32)
        marked[np.append(firsts[side][1:], len(marked)) - 1] += (side + 1) * size
        order[np.arange(len(marked)) + before[groups[side]]] = marked
    joined = written.take(pa.array(order))
    ends = np.frombuffer(joined.buffers()[1], np.int64)[np.cumsum(n_tokens)]
    data, begin, hashes = memoryview(joined.buffers()[2]), 0, []
    for end in ends.tolist():
        hashes.append(hashlib.sha256(data[begin : end - 1]).hexdigest() if end > begin else "")
        begin = end
    return hashes


def _aligned_slice(texts: pa.Array, words: Words) -> dict[str, pa.Array]:
    """Per text its figures and, in ``at`` and ``links``, which of the slice's ``pairs`` it links how often.

    ``docs`` says how many of the texts hold each pair.
    """
    n_docs = len(texts)
    filled = texts.fill_null("")
    spaced = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), filled, pa.scalar("", pa.large_string()))
    offsets = np.frombuffer(spaced.buffers()[1], np.int64)[: n_docs + 1]
    data = spaced.buffers()[2]
    starts = _word_starts(np.frombuffer(data, np.uint8)[: offsets[-1]], offsets, words.whole)
    word_doc = np.repeat(np.arange(n_docs), np.diff(np.searchsorted(starts, offsets)))
    bounds = pa.py_buffer(np.append(starts, offsets[-1]))
    found = pa.Array.from_buffers(pa.large_string(), len(starts), [None, bounds, data]).dictionary_encode()
    places = words.look_up(found.dictionary.to_pylist())[found.indices.to_numpy()]
    kept = pc.binary_length(filled).to_numpy() > 0
    kept[word_doc[~words.exact[places]]] = False
    places, word_doc = places[kept[word_doc]], word_doc[kept[word_doc]]

    a, b = (words.tokens(side, places, word_doc) for side in (0, 1))
    if not len(a):
        none = pa.array(np.zeros(n_docs, np.int64))
        empty = pa.ListArray.from_arrays(pa.array(np.zeros(n_docs + 1, np.int32)), pa.array([], pa.int32()))
        return {name: none for name in FIGURES} | {
            "groups_sha256": pa.array([""] * n_docs), "at": empty, "links": empty, "pairs": np.empty(0, np.int64), "docs": np.empty(0, np.int64)}

    b_of_a, a_of_b = _covering(a, b), _covering(b, a)
    # Where tokens of both sides start, the ones before them ended together: a group begins.
    begins = [a["start"].to_numpy() == b["start"].to_numpy()[b_of_a], b["start"].to_numpy() == a["start"].to_numpy()[a_of_b]]
    firsts = [np.flatnonzero(begin) for begin in begins]
    groups = [np.cumsum(begin) - 1 for begin in begins]
    # All overlaps; tokens that start together are found from either side and count once.
    ids, doc = [side["id"].to_numpy() for side in (a, b)], a["doc"].to_numpy()
    later = ~begins[1]
    keys = np.concatenate([
        (doc * IDS + ids[0]) * IDS + ids[1][b_of_a],
        (doc[a_of_b[later]] * IDS + ids[0][a_of_b[later]]) * IDS + ids[1][later]])
    keys, links = np.unique(keys, return_counts=True)
    pairs, at, docs = np.unique(keys % (IDS * IDS), return_inverse=True, return_counts=True)
    bounds = np.searchsorted(keys, np.arange(n_docs + 1) * IDS * IDS)
    n_a, n_b, n_groups = (np.bincount(rows, minlength=n_docs) for rows in (doc, b["doc"].to_numpy(), doc[begins[0]]))
    bounds = pa.array(bounds.astype(np.int32))
    return {
        "n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(n_groups),
        "n_links": pa.array(n_a + np.bincount(b["doc"].to_numpy()[later], minlength=n_docs)),
        "groups_sha256": pa.array(_group_hashes(ids, groups, firsts, n_a + n_b)),
        "at": pa.ListArray.from_arrays(bounds, pa.array(at.astype(np.int32))),
        "links": pa.ListArray.from_arrays(bounds, pa.array(links.astype(np.int32))),
        "pairs": pairs, "docs": docs,
    }


FIGURES = ["n_a", "n_b", "n_groups", "n_links"]


def _slices(column: pa.Array) -> Iterator[tuple[int, int]]:
    """(first row, end) of slices of about ``SLICE_BYTES``."""
    total = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    row, before = 0, 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(total, before + SLICE_BYTES, side="right")))
        yield row, end
        row, before = end, int(total[end - 1])


def aligned_tokens(
    docs: DataFrame, byte_tokenizer: str | None = None, piece_tokenizer: str | None = None,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document.

    ``byte_tokenizer`` is the JSON file of a byte-level BPE (A), which encodes a
    space and the text; ``piece_tokenizer`` a SentencePiece model (B), which adds
    that space itself.  Both default to files in the folder that TOKENIZER_DIR
    names.  Only the driver reads them: their content, a few megabytes whatever
    the corpus, goes to the tasks.  Strings of special tokens are plain text.

    Returns the id; ``n_a``, ``n_b``: tokens; ``n_groups``: shortest parts at
    whose ends tokens of both sides end; ``n_links``: pairs of overlapping
    tokens; ``n_best``: links whose id pair is in as many documents as any pair
    of that A id; ``count_sum``: those document counts, summed over the links;
    ``groups_sha256``: hash of the groups, written ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or that a tokenizer doesn't give back byte by
    byte, has no tokens: zeros and an empty hash.  Repeated rows each count as a
    document.  Other columns are neither read nor returned.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_tokenizer or os.path.join(folder, "byte_bpe_50k.json"), "rb") as file:
        first = file.read()
    with open(piece_tokenizer or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        second = file.read()

    docs = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    key = docs.columns[0]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _known_words(first, second)
        for batch in batches:
            column = batch.column(1).cast(pa.large_string())
            for row, end in _slices(column):
                found = _aligned_slice(column.slice(row, end - row), words)
                # The slice's own pairs travel with its first document.
                per_slice = [pa.array([found[name].tolist()] + [None] * (end - row - 1), pa.list_(pa.int64())) for name in ("pairs", "docs")]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), *[found[name] for name in (*FIGURES, "groups_sha256", "at", "links")],
                     *per_slice, pa.array([uuid.uuid4().hex] * (end - row))],
                    names=[field.name for field in schema])

    schema = T.StructType([
        T.StructField(key, docs.schema[0].dataType), *[T.StructField(name, T.LongType()) for name in FIGURES],
        T.StructField("groups_sha256", T.StringType()),
        *[T.StructField(name, T.ArrayType(T.IntegerType())) for name in ("at", "links")],
        *[T.StructField(name, T.ArrayType(T.LongType())) for name in ("pairs", "docs")], T.StructField("slice", T.StringType())])
    slices = stored(docs.mapInArrow(align, schema), "aligned_tokens")

    asked = slices.where(F.size("pairs") > 0).select(
        F.col("slice").alias("asking"), F.explode(F.arrays_zip("pairs", "docs")).alias("_pair"))
    asked = asked.select("asking", F.col("_pair.pairs").alias("pair"), F.col("_pair.docs").alias("docs"))
    counts = asked.groupBy("pair").agg(F.sum("docs").alias("count"))
    best = counts.groupBy(F.shiftright("pair", 20).alias("a")).agg(F.max("count").alias("best"))
    counts = counts.join(best, F.shiftright("pair", 20) == F.col("a")).select("pair", "count", (F.col("count") == F.col("best")).alias("best"))
    answers = asked.select("asking", "pair").join(counts, "pair")

    result = T.StructType([*schema.fields[:5], T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType()), schema.fields[5]])

    def summed(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        pairs = pairs.sort_by("pair")
        texts = texts.combine_chunks()
        at, links = (texts[name].combine_chunks() for name in ("at", "links"))
        ends = np.append(0, np.cumsum(pc.list_value_length(at).to_numpy(zero_copy_only=False)))
        at, links = at.flatten().to_numpy(), links.flatten().to_numpy().astype(np.int64)
        for name, values in (("n_best", pairs["best"]), ("count_sum", pairs["count"])):
            total = np.append(0, np.cumsum(links * values.to_numpy().astype(np.int64)[at]))[ends]
            texts = texts.append_column(name, pa.array(np.diff(total)))
        return texts.select([field.name for field in result])

    wanted = slices.select(key, *FIGURES, "groups_sha256", "at", "links", "slice")
    return wanted.groupBy("slice").cogroup(answers.groupBy("asking")).applyInArrow(summed, result)
