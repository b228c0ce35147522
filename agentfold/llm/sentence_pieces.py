"""Encoding into SentencePiece ids and back, with one forward pass for all words that start alike.

Pieces never reach from one word into the next, so it is enough to encode every distinct word once. The words, marked
with the blanks before them, are sorted; going through them in order walks their trie depth first. The forward table,
which says for each prefix how its best segmentation ends, is kept for the prefix shared with the previous word, and
only the rest is worked out.

In unigram models the best segmentation has the highest sum of scores. In byte-pair models a piece may only follow
another if no merge crosses the border between them; one ending of each prefix fits, which makes the forward table
equal to the result of the merges.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from agentfold.llm.base import documents, pieces

MARK = "▁"
NORMAL, USER_DEFINED, BYTE = 1, 4, 6
# What a Python worker has found out about pairs of pieces and words, by model. MOST entries each, words of SHORT
# characters at most. Words are forgotten when a task ends.
REMEMBERED: dict[str, tuple[dict[tuple[str, str], bool], dict[str, bytes]]] = {}
MOST, SHORT = 500_000, 64


class PieceModel:
    """The pieces of a model file, for encoding and decoding without the file."""

    def __init__(self, names: list[str], scores: list[float], kinds: list[int], merges: bool):
        self.names, self.merges = names, merges
        self.scores = {p: s for p, s, k in zip(names, scores, kinds) if k in (NORMAL, USER_DEFINED)}
        self.codes = {p: np.int32(i).tobytes() for i, p in enumerate(names) if p in self.scores}
        self.byte_ids = {int(p[3:5], 16): i for i, (p, k) in enumerate(zip(names, kinds)) if k == BYTE}
        self.unknown = kinds.index(2) if 2 in kinds else 0
        self.worst = min(self.scores.values(), default=0.0) - 10.0
        # When each piece arises, and the two pieces that merge into it last; single characters are there from the start.
        order = {p: n for n, p in enumerate(sorted(self.scores, key=lambda p: -self.scores[p]))}
        self.halves = {p: h for p in self.scores if len(p) > 1 and (h := self._halves(p))} if merges else {}
        self.order = {p: order[p] for p in self.halves}
        # One string for each piece, so that remembered pairs need none of their own.
        self.known = {p: p for p in self.halves}
        self.reach: dict[str, int] = {}
        for p in self.halves if merges else self.scores:
            self.reach[p[-2:]] = max(len(p), self.reach.get(p[-2:], 1))
        self.key = hashlib.sha256(repr((names, scores, merges)).encode()).hexdigest()
        self._follows, self._codes = REMEMBERED.setdefault(self.key, ({}, {}))

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a byte-pair or unigram model that leaves the text as it is and marks the blank before each word."""
        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            proto.ParseFromString(file.read())
        norm, kind = proto.normalizer_spec, proto.trainer_spec.model_type
        if norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.add_dummy_prefix or kind not in (1, 2):
            raise ValueError("the model changes texts before encoding, or is neither a unigram nor a byte-pair model")
        return cls([p.piece for p in proto.pieces], [p.score for p in proto.pieces], [p.type for p in proto.pieces], kind == 2)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("word", "texts", "_follows", "_codes")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._follows, self._codes = REMEMBERED.setdefault(self.key, ({}, {}))

    @cached_property
    def word(self) -> re.Pattern:
        """Splits a marked text where no piece can reach across: before marks, and around line ends if no piece has one."""
        if any(MARK in p.lstrip(MARK) for p in self.scores):
            return re.compile(".+", re.DOTALL)
        if any("\n" in p for p in self.scores):
            return re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
        return re.compile(f"\n|{MARK}+[^{MARK}\n]*|[^{MARK}\n]+")

    def words(self, text: str) -> list[str]:
        return self.word.findall(MARK + text.replace(" ", MARK)) if text else []

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The last merge on the way from characters to a piece; None if merging them never gives the piece.

        The neighbours that form the piece with the highest score merge first, the leftmost of equal ones.
        """
        parts = list(piece)
        while len(parts) > 2:
            joined = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            if max(joined) == -np.inf:
                return None
            i = joined.index(max(joined))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], parts[1]

    def follows(self, before: str, piece: str) -> bool:
        """Whether merging leaves ``piece`` apart from the piece before it.

        Going back in time, the later of the two neighbours at the border is undone; no pair of neighbours that met
        there may form a piece before either of them merged with its other side.
        """
        if (known := self._follows.get((before, piece))) is not None:
            return known
        key = (self.known.get(before, before), self.known.get(piece, piece))
        if len(self._follows) > MOST:
            self._follows.clear()
        order, halves = self.order, self.halves
        left, right, left_until, right_until = before, piece, 1 << 40, 1 << 40
        while True:
            met = order.get(left + right, 1 << 41)
            if met < left_until and met <= right_until:
                self._follows[key] = False
                return False
            left_made, right_made = order.get(left, -1), order.get(right, -1)
            if left_made < 0 and right_made < 0:
                self._follows[key] = True
                return True
            if left_made > right_made:
                left, left_until = halves[left][1], left_made
            else:
                right, right_until = halves[right][0], right_made

    def _merge_ending(self, word: str, end: int, starts: list[int]) -> int:
        """Where the last piece of ``word[:end]`` starts after all merges."""
        known, halves = self._follows, self.halves
        for start in range(max(0, end - self.reach.get(word[end - 2 : end], 1)), end - 1):
            piece = word[start:end]
            if piece in halves:
                if not start:
                    return 0
                before = word[starts[start] : start]
                fits = known.get((before, piece))
                if fits or fits is None and self.follows(before, piece):
                    return start
        return end - 1

    def _best_ending(self, word: str, end: int, totals: list[float]) -> int:
        """Where the last piece of the segmentation of ``word[:end]`` with the highest sum of scores starts."""
        best, at = totals[end - 1] + self.scores.get(word[end - 1], self.worst), end - 1
        for start in range(max(0, end - self.reach.get(word[max(0, end - 2) : end], 1)), end - 1):
            score = self.scores.get(word[start:end])
            if score is not None and totals[start] + score > best:
                best, at = totals[start] + score, start
        totals.append(best)
        return at

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """The ids of each word, as the bytes of 32-bit integers."""
        codes: dict[str, bytes] = {}
        # For each prefix of the current word: where its last piece starts, and its score.
        last, starts, totals = "", [0], [0.0]
        for word in sorted(words):
            same, most = 0, min(len(last), len(word))
            while same < most and last[same] == word[same]:
                same += 1
            del starts[same + 1 :], totals[same + 1 :]
            for end in range(same + 1, len(word) + 1):
                starts.append(self._merge_ending(word, end, starts) if self.merges else self._best_ending(word, end, totals))
            end, found = len(word), []
            while end:
                piece = word[starts[end] : end]
                found.append(self.codes.get(piece) or self._spelled(piece))
                end = starts[end]
            codes[word] = b"".join(reversed(found))
            last = word
        return codes

    def _spelled(self, character: str) -> bytes:
        """The ids of a character that is no piece: those of its bytes."""
        return np.array([self.byte_ids.get(b, self.unknown) for b in character.encode()], dtype=np.int32).tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        split = [None if t is None else self.words(t) for t in texts]
        if len(self._codes) > MOST:
            self._codes.clear()
        codes = self._codes
        new = {w for words in split if words for w in words} - codes.keys()
        codes.update(self.encode_words(new))
        ids = [None if words is None else np.frombuffer(b"".join(map(codes.__getitem__, words)), dtype=np.int32)
                for words in split]
        for word in new:
            if len(word) > SHORT:
                del codes[word]
        return ids

    @cached_property
    def texts(self) -> list[bytes]:
        single = {i: bytes([b]) for b, i in self.byte_ids.items()}
        return [single.get(i, p.replace(MARK, " ").encode() if p in self.codes else b"") for i, p in enumerate(self.names)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the blank that encoding puts first; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def model_path(folder: str | None = None) -> str:
    """The SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``docs`` plus ids, an array of integers over the whole text: null for a null text, empty for an empty one.

    Decoding gives the text back, save that the mark U+2581 in a text reads as a blank. Memory grows in proportion to the
    longest text, with blanks or without.
    """

    @F.pandas_udf("array<int>")
    def to_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            for rows in pieces([texts.to_frame("text").reset_index(drop=True)], "text", 2_000_000):
                yield pd.Series(model.encode(list(rows["text"])), dtype=object)
        model._codes.clear()

    return docs.select(*[docs[c] for c in docs.columns if c != "ids"], to_ids("text").alias("ids"))


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """``encoded`` plus decoded, the text of the column ids; null where ids is null."""

    @F.pandas_udf("string")
    def to_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            yield pd.Series([None if x is None else model.decode(x) for x in ids], dtype=object)

    return encoded.select(*[encoded[c] for c in encoded.columns if c != "decoded"], to_text("ids").alias("decoded"))


def sentence_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The ids of each document's text, their number, and the SHA-256 of the text that they decode to."""
    model = PieceModel.load(model_path())
    coded = decode(encode(documents(spark, root).select("doc_id", "text"), model).drop("text"), model)
    return coded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_ids"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
