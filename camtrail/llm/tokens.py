"""Token ids of whole texts under a SentencePiece model of the merge type (BPE), and texts from ids.

A merge-type model joins, again and again, the two neighbouring parts whose
union ranks highest.  The result can be found without that global contest: it
is the only division of a text into pieces in which every two neighbours, merged
anew by themselves, stay the two pieces they are.  So a text is read from left
to right by the longest piece that begins at each place; where a piece and the
one before it do not stay apart a shorter one is tried, and a place from which
no piece leads on is marked as failed and never tried again.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from camtrail.llm import words as w
from camtrail.sources.tables import table_path

BLANK = "▁"        # stands for a space inside pieces
NEVER = float("-inf")   # rank of parts that have no union
REMEMBERED = 300_000    # new stretches after which those not met since the last time are forgotten
REMEMBERED_LENGTH = 64  # longest of them


class Encoder(dict):
    """Ids of texts, packed as little-endian unsigned 32-bit integers.

    As a dict it remembers the ids of short stretches, mostly single words.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self.library = library = SentencePieceProcessor(model_proto=model)
        numbers = range(library.get_piece_size())
        if any(map(library.is_unused, numbers)) or sum(map(library.is_byte, numbers)) != 256:
            raise ValueError("the model must use all its pieces and have one for each byte")
        self.ids = {library.id_to_piece(i): i for i in numbers
                    if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))}
        self.scores = {piece: library.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.begin, self.end = (self.packed([i]) for i in (library.bos_id(), library.eos_id()))
        self.older = {}
        self.stay_apart = lru_cache(1 << 18)(self._stay_apart)
        # Read backwards, all pieces that begin at a place end there, and the longest is reported first.
        self.beginnings = ahocorasick.Automaton()
        for piece in self.ids:
            self.beginnings.add_word(piece[::-1], 1 << len(piece))
        self.beginnings.make_automaton()
        self.stretches = re.compile(self._stretches())

    @staticmethod
    def packed(ids: list[int]) -> bytes:
        return np.array(ids, "<u4").tobytes()

    def _stretches(self) -> str:
        """Pattern of stretches that no piece reaches out of, so that each can be divided by itself."""
        if any(BLANK in piece.lstrip(BLANK) for piece in self.ids):
            return r"[\s\S]+"
        inner = [piece.lstrip(BLANK) for piece in self.ids if len(piece) > 1]
        joining = {c for piece in inner for c in piece}
        letters = {c for c in joining if c.isalnum()}
        # Letters and signs seldom share a piece; letters that do so are kept with all around them.
        mixed = letters & {c for piece in inner for a, b in pairwise(piece) if (a in letters) != (b in letters) for c in (a, b)}

        def one_of(characters: set[str]) -> str:
            return "[" + "".join(map(re.escape, sorted(characters))) + "]" if characters else "(?!)"

        apart = [rf"{BLANK}*+{one_of(c)}++(?!{one_of(mixed)})" for c in (letters - mixed, joining - letters)]
        return "|".join([*apart, f"{BLANK}*{one_of(joining)}+", f"{BLANK}+", r"[\s\S]"])

    def __missing__(self, stretch: str) -> bytes:
        found = self.older.get(stretch)
        if found is None:
            ids = []
            for piece in self.pieces(stretch):
                ids += [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()]
            found = self.packed(ids)
        if len(stretch) <= REMEMBERED_LENGTH:
            self[stretch] = found
        return found

    def _stay_apart(self, before: str, piece: str) -> bool:
        """Whether merging anew leaves exactly these two pieces (or the one, after an empty ``before``)."""
        parts, rank = list(before + piece), self.scores.get
        unions = [rank(a + b, NEVER) for a, b in pairwise(parts)]
        while unions and (best := max(unions)) > NEVER:
            at = unions.index(best)
            parts[at: at + 2] = [parts[at] + parts[at + 1]]
            del unions[at]
            if at:
                unions[at - 1] = rank(parts[at - 1] + parts[at], NEVER)
            if at < len(unions):
                unions[at] = rank(parts[at] + parts[at + 1], NEVER)
        return parts == ([before, piece] if before else [piece])

    def pieces(self, text: str) -> list[str]:
        """The pieces of a stretch; characters that the model lacks stand alone."""
        lengths = [0b10] * len(text)  # bit n: a piece of n characters begins here; one character always may
        for end, length in self.beginnings.iter(text[::-1]):
            lengths[-1 - end] |= length
        failed = bytearray(len(text) + 1)
        begins, untried, before, at = [], [], "", 0  # where each piece so far begins, and the lengths left to try there
        left = lengths[0]
        while at < len(text):
            if not left:
                failed[at] = 1
                at, left = begins.pop(), untried.pop()
                before = text[begins[-1]:at] if begins else ""
                continue
            longest = left.bit_length() - 1
            left ^= 1 << longest
            end = at + longest
            piece = text[at:end]
            if not failed[end] and self.stay_apart(before, piece):
                begins.append(at)
                untried.append(left)
                before, at = piece, end
                left = lengths[at] if at < len(text) else 0
        begins.append(at)
        return [text[a:b] for a, b in pairwise(begins)]

    def encode(self, text: str | None) -> bytes:
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()
        stretches = self.stretches.findall(self.library.normalize(text or ""))
        return b"".join([self.begin, *map(self.__getitem__, stretches), self.end])

    def decode(self, packed: bytes | None) -> str | None:
        return None if packed is None else self.library.decode(np.frombuffer(packed, "<u4").tolist())


@lru_cache(2)
def encoder(model: bytes) -> Encoder:
    """The encoder of a model, built once in each Python process."""
    return Encoder(model)


def read_model(path: str) -> bytes:
    """A model file, read where the job is started: tasks get its content, not its path."""
    with open(path, "rb") as file:
        return file.read()


def encoded(text: Column, model: bytes) -> Column:
    """Ids of each text between the model's begin and end ids, as packed 32-bit integers (``BINARY``).

    Files of such rows can be mapped as arrays by a training loader.  Null
    and empty texts have the begin and end ids alone.
    """
    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        one = encoder(model).encode
        return pa.array([one(t) for (part,) in w.slices(texts) for t in part.to_pylist()], pa.binary())

    return encode(text.cast("string"))


def decoded(ids: Column, model: bytes) -> Column:
    """Text of packed ids; null for null."""
    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        one = encoder(model).decode
        return pa.array([one(p) for (part,) in w.slices(packed) for p in part.to_pylist()], pa.string())

    return decode(ids)


def encoded_with_text(text: Column, model: bytes) -> Column:
    """``ids`` as from ``encoded`` and ``text``, what they decode to, from one pass over the texts."""
    @F.arrow_udf("struct<ids:binary,text:string>")
    def encode(texts: pa.Array) -> pa.Array:
        one = encoder(model)
        ids = [one.encode(t) for (part,) in w.slices(texts) for t in part.to_pylist()]
        return w.struct({"ids": pa.array(ids, pa.binary()), "text": pa.array(map(one.decode, ids), pa.string())})

    return encode(text.cast("string"))


def token_digests(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Number and digest of the token ids of every document, and the digest of the text they decode to.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that
    ``TOKENIZER_DIR`` names.
    """
    model = read_model(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = docs.select("doc_id", encoded_with_text(F.col("text"), model).alias("t")).select("doc_id", "t.*")
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
