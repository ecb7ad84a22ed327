"""Byte-level BPE encoding and decoding.

The vocabulary comes from a file of ranks: one line per token with its bytes in
base64 and its rank, which is also its id and the priority of its merge.  For the
tokenizers library every byte is written as one printable character, so
tokens become strings; decoding reverses that table.  Texts pass through in
Arrow batches and are encoded in slices of bounded size, each new word once.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator
from itertools import islice
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from mailyard.llm.frames import table, whole

# How the vocabularies' makers split texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SLICE_CHARS = 500_000
KNOWN_WORDS = 200_000


def byte_characters() -> list[str]:
    """The character that stands for each byte.

    Visible Latin-1 characters stand for themselves, the other bytes take the
    characters from U+0100 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file by id."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def build_tokenizer(tokens: list[bytes]) -> Tokenizer:
    """A tokenizer of single words whose merges are all ways to join two tokens to a third, by its rank."""
    chars = byte_characters()
    names = ["".join(chars[b] for b in token) for token in tokens]
    ids = {name: i for i, name in enumerate(names)}
    merges = [
        (name[:cut], name[cut:])
        for name in names
        for cut in range(1, len(name))
        if name[:cut] in ids and name[cut:] in ids
    ]
    tokenizer = Tokenizer(models.BPE(vocab=ids, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return tokenizer


def latin_split() -> re.Pattern:
    """``SPLIT`` for texts of Latin-1 characters only, where it can name all letters and digits."""
    kinds = {kind: "".join(re.escape(chr(i)) for i in range(256) if category(chr(i))[0] == kind) for kind in "LN"}
    space = r"\t-\r \x85\xa0"
    pattern = SPLIT.replace(r"[^\s\p{L}\p{N}]", f"[^{space}{kinds['L']}{kinds['N']}]")
    pattern = pattern.replace(r"\p{L}", f"[{kinds['L']}]").replace(r"\p{N}", f"[{kinds['N']}]")
    return re.compile(pattern.replace(r"\s", f"[{space}]").replace(r"\S", f"[^{space}]"))


def running(sizes: list[int] | np.ndarray) -> np.ndarray:
    """Where each of several neighbouring runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


class Numbers(dict):
    """Numbers words from 0 as they come."""

    def __missing__(self, word: str) -> int:
        self[word] = len(self)
        return self[word]


class WordEncoder:
    """Encodes texts word by word; a word that comes again is looked up.

    Words never merge with their neighbours, so this changes no id.  At
    ``KNOWN_WORDS`` different words the memory of them starts afresh.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.latin, self.any = latin_split(), pre_tokenizers.Split(Regex(SPLIT), behavior="isolated")
        self._forget()

    def _forget(self) -> None:
        self.known = Numbers()
        self.sizes, self.chars = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(0, np.int32)

    def _learn(self, words: list[str]) -> None:
        found = self.tokenizer.encode_batch(words, add_special_tokens=False)
        self.sizes = np.append(self.sizes, [len(e) for e in found])
        self.chars = np.append(self.chars, [len(w) for w in words])
        self.ids = np.append(self.ids, np.array([i for e in found for i in e.ids], np.int32))
        self.starts = np.append(self.starts, np.array([at for e in found for at, _ in e.offsets], np.int32))

    def split(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return [word for word, _ in self.any.pre_tokenize_str(text)]
        return self.latin.findall(text)

    def encode(self, texts: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
        """Ids of each text, and for each token the place of its first character in code points.

        Tokens that share a character, because it was split, have the same place.
        """
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        known, before = self.known, len(self.known)
        numbers, words = [], []
        for text in texts:
            found = self.split(text)
            words.append(len(found))
            numbers.append(np.fromiter(map(known.__getitem__, found), np.int64, len(found)))
        if len(known) > before:
            self._learn(list(islice(known, before, None)))
        numbers = np.concatenate(numbers)
        sizes, ends = self.sizes[numbers], running(words)
        done = running(sizes)
        firsts = running(self.sizes)
        at = np.repeat(firsts[numbers] - done[:-1], sizes) + np.arange(done[-1])
        chars = running(self.chars[numbers])
        places = chars[:-1] - np.repeat(chars[ends[:-1]], words)
        offsets = pa.array(done[ends], pa.int32())
        starts = (np.repeat(places, sizes) + self.starts[at]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, self.ids[at]), pa.ListArray.from_arrays(offsets, starts)


def slices(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts of about ``SLICE_CHARS`` characters, one text at least."""
    run: list[str] = []
    size = 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= SLICE_CHARS:
            yield run
            run, size = [], 0
    if run:
        yield run


def token_bytes(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The bytes that each list of ids stands for."""
    parts = pa.ListArray.from_arrays(ids.offsets, tokens.take(ids.flatten()))
    return pc.binary_join(parts, b"")


def _on_batches(spark: SparkSession, tokens: list[bytes], work: Callable) -> Callable:
    """``work(texts, their rows, encoder, tokens)`` over slices of Arrow batches; the tokenizer is built and sent once."""
    sent = spark.sparkContext.broadcast((build_tokenizer(tokens).to_str(), tokens))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, tokens = WordEncoder(Tokenizer.from_str(sent.value[0])), pa.array(sent.value[1], pa.binary())
        for batch in batches:
            at = 0
            for texts in slices(batch.column("text").to_pylist()):
                yield work(texts, batch.slice(at, len(texts)), encoder, tokens)
                at += len(texts)

    return run


def encode(
    docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text", with_starts: bool = True
) -> DataFrame:
    """Token ids of every whole text, without special tokens.

    Null texts count as empty and have no tokens.  Rows that repeat are each
    encoded; other columns are ignored; an empty table gives an empty result.
    Long texts are encoded whole; one text and its ids must fit a task's memory.

    Returns doc_id, ids (array of int) and, unless ``with_starts`` is off, starts
    (array of int): where in the text, in code points, each token begins.
    """
    names = ["doc_id", "ids", "starts"] if with_starts else ["doc_id", "ids"]

    def work(texts, rows, encoder, tokens):
        found = [rows.column("doc_id"), *encoder.encode(texts)]
        return pa.RecordBatch.from_arrays(found[: len(names)], names)

    source = docs.select(F.col(id_col).alias("doc_id"), whole(F.col(text_col)).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    run = _on_batches(docs.sparkSession, read_ranks(rank_path), work)
    return source.mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{name} array<int>" for name in names[1:]))


def decode(
    encoded: DataFrame, rank_path: str, id_col: str = "doc_id", ids_col: str = "ids"
) -> DataFrame:
    """Texts of lists of token ids.

    Bytes are joined before they are read as UTF-8, so characters that were
    split over tokens come back whole; what a list cut out of a longer one has
    of a character at its ends becomes U+FFFD.  Null lists give empty texts.

    Returns doc_id, text.
    """
    sent = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(sent.value, pa.binary())
        for batch in batches:
            ids = batch.column("ids")
            texts = [b.decode("utf-8", "replace") for b in token_bytes(ids, tokens).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    ids = F.coalesce(F.col(ids_col).cast("array<int>"), F.array().cast("array<int>"))
    source = encoded.select(F.col(id_col).alias("doc_id"), ids.alias("ids"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, text string")


def round_trip(
    docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every whole text, decode the ids again, and return digests of both.

    Ids and bytes stay within their batch, so only the digests leave the tasks.
    Odd rows are treated as in :func:`encode`.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256 (of the decoded bytes).
    """

    def sha256(values: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(v.as_buffer()).hexdigest() for v in values], pa.string())

    def work(texts, rows, encoder, tokens):
        ids, _ = encoder.encode(texts)
        decimal = pa.ListArray.from_arrays(ids.offsets, ids.flatten().cast(pa.string()))
        return pa.RecordBatch.from_arrays(
            [
                rows.column("doc_id"),
                pc.list_value_length(ids).cast(pa.int64()),
                sha256(pc.binary_join(decimal, ",")),
                sha256(token_bytes(ids, tokens)),
            ],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )

    source = docs.select(F.col(id_col).alias("doc_id"), whole(F.col(text_col)).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    run = _on_batches(docs.sparkSession, read_ranks(rank_path), work)
    return source.mapInArrow(
        run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def rank_file(folder: str | None = None) -> str:
    """Path of the multilingual rank file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode all documents with the multilingual vocabulary."""
    return round_trip(table(spark, tables_dir, "documents"), rank_file())
