"""SentencePiece encoding and decoding with a Viterbi search that words with a common prefix share.

Pieces never reach across a word mark or, in most models, from Latin letters to other characters,
so a text is encoded word by word, and each distinct word once. New words are sorted, which puts them in the order of a
depth-first walk through their trie: the forward cells of a word's prefix are
still those of the word before it, and only its remaining characters are searched.

In a unigram model a path scores the sum of its pieces. In a byte-pair model, two
neighbouring pieces are possible only if merging their text gives those two again;
exactly one path to each position passes this test, the one that merging finds.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain, repeat
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.batches import Remembered, map_batches, read_table, tokenizer_path

MARK = "▁"  # stands for a space and begins a word
MODEL_FILE = "piece_bpe_32k.model"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
KNOWN_WORDS = 400_000
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"  # letters that most models never put into one piece with other characters
IMPOSSIBLE = float("-inf")
UNKNOWN_CHARACTER = -1  # stands in a path for a character that is no piece


class PieceModel:
    """The pieces of a SentencePiece model file without text normalisation rules or user-defined pieces."""

    def __init__(self, model_file: str):
        from ahocorasick import Automaton
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        rules, pieces = model.normalizer_spec, model.pieces
        self.kind = model.trainer_spec.model_type
        self.ids = {piece.piece: number for number, piece in enumerate(pieces) if piece.type == NORMAL}
        if (self.kind not in (UNIGRAM, BPE) or rules.precompiled_charsmap or rules.remove_extra_whitespaces
                or not (rules.add_dummy_prefix and rules.escape_whitespaces) or MARK not in self.ids
                or any(piece.type == USER_DEFINED for piece in pieces)
                or any(re.search(f"[^{MARK}]{MARK}", text) for text in self.ids)):
            raise ValueError(f"{model_file} normalises texts, or has user-defined pieces or pieces across words")
        self.pieces = [piece.piece for piece in pieces]
        self.scores = [piece.score for piece in pieces]
        self.joined = {text: self.scores[number] for text, number in self.ids.items()}
        self.found_in = Automaton()
        for text, number in self.ids.items():
            self.found_in.add_word(text, (len(text), number))
        self.found_in.make_automaton()
        self.unknown = next((number for number, piece in enumerate(pieces) if piece.type == UNKNOWN), 0)
        self.bytes = [number for number, piece in enumerate(pieces) if piece.type == BYTE]
        # Unknown characters in a row are one piece where they do not give bytes, so they must not be cut apart.
        mixed = not self.bytes or any(re.search(f"[{LATIN}][^{LATIN}]|[^{LATIN}{MARK}][{LATIN}]", text) for text in self.ids)
        self.word = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+" if mixed else f"{MARK}*[{LATIN}]+|{MARK}*[^{LATIN}{MARK}]+|{MARK}+")
        self.least = min(self.joined.values()) - 10
        self.texts = [bytes([self.bytes.index(number)]) if piece.type == BYTE
                      else piece.piece.replace(MARK, " ").encode() if piece.type == NORMAL
                      else " ⁇ ".encode() if piece.type == UNKNOWN else b""
                      for number, piece in enumerate(pieces)]
        self.stable = Remembered(self.stays_apart)

    def stays_apart(self, pair: int) -> bool:
        """Whether merging the text of two pieces, numbered as one number, gives these two again."""
        one, other = (self.pieces[number] for number in divmod(pair, len(self.pieces)))
        return self.merge(one + other) == [one, other]

    def merge(self, text: str) -> list[str]:
        """Byte-pair merging of a short text: the best-scored neighbours first, from the left among equals."""
        parts = list(text)
        while True:
            scores = list(map(self.joined.get, map(add, parts, parts[1:]), repeat(IMPOSSIBLE)))
            best = max(scores, default=IMPOSSIBLE)
            if best == IMPOSSIBLE:
                return parts
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def encode_words(self, words: Iterable[str]) -> dict[str, tuple[int, ...]]:
        """Piece ids of each distinct word."""
        found, before = {}, ""
        # For each length of prefix: the last piece of its best path, and the score of that path.
        last, totals = [UNKNOWN_CHARACTER], [0.0]
        scores, stable, unigram, size = self.scores, self.stable, self.kind == UNIGRAM, len(self.pieces)
        for word in sorted(words):
            shared = 0
            for one, other in zip(before, word):
                if one != other:
                    break
                shared += 1
            del last[shared + 1:], totals[shared + 1:]
            for end, (length, piece) in self.found_in.iter(word):
                end += 1
                if end <= shared:
                    continue
                while len(last) <= end:
                    last.append(UNKNOWN_CHARACTER)
                    totals.append(totals[-1] + self.least)
                start = end - length
                if unigram:
                    total = totals[start] + scores[piece]
                    if total > totals[end]:
                        last[end], totals[end] = piece, total
                elif last[end] < 0 and (last[start] < 0 or stable[last[start] * size + piece]):
                    last[end] = piece
            for _ in range(len(word) + 1 - len(last)):
                last.append(UNKNOWN_CHARACTER)
                totals.append(totals[-1] + self.least)
            found[word] = self.path(word, last)
            before = word
        return found

    def path(self, word: str, last: list[int]) -> tuple[int, ...]:
        """The pieces that lead to the end of a word; characters that are none give their bytes, or one unknown piece in a row."""
        end, path = len(word), []
        while end:
            piece = last[end]
            if piece >= 0:
                path.append(piece)
                end -= len(self.pieces[piece])
            else:
                end -= 1
                if self.bytes:
                    path += [self.bytes[byte] for byte in reversed(word[end].encode())]
                elif path[-1:] != [self.unknown]:
                    path.append(self.unknown)
        return tuple(reversed(path))

    def decode(self, ids: Iterable[int]) -> str:
        """The text of some pieces, with the space that encoding puts before a text."""
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")


class Encoder:
    """Encodes lists of texts, remembering up to KNOWN_WORDS words between them, or those of the last list."""

    def __init__(self, model: PieceModel):
        self.model, self.known = model, {}

    def encode(self, texts: Iterable[str | None]) -> list[list[tuple[tuple[int, ...], str]]]:
        """The words of each text, as their piece ids and the text these decode to."""
        split = [self.model.word.findall(MARK + text.replace(" ", MARK)) if text else [] for text in texts]
        words = set(chain.from_iterable(split))
        new = words.difference(self.known)
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known, new = {}, words
        self.known.update((word, (ids, self.model.decode(ids))) for word, ids in self.model.encode_words(new).items())
        return [list(map(self.known.__getitem__, text)) for text in split]


@lru_cache(maxsize=1)
def worker_encoder(model_file: str) -> Encoder:
    """The encoder that the tasks of one Python worker share, with the words it knows."""
    return Encoder(PieceModel(model_file))


def id_lists(texts: list[list[tuple[tuple[int, ...], str]]]) -> pa.ListArray:
    """The piece ids of encoded texts as one flat array with the place where each text starts."""
    lengths = [sum(len(ids) for ids, _ in words) for words in texts]
    ids = np.fromiter(chain.from_iterable(ids for words in texts for ids, _ in words), np.int32, sum(lengths))
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths]), pa.int32()), pa.array(ids))


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, piece_ids) of every row of `docs` (doc_id, text), as the SentencePiece library gives them.

    `model_file` must be readable by every executor. No begin or end pieces are
    added. A null or empty text has no pieces. Repeated rows each give a row; other
    columns are not read.
    """
    return encode_and_decode(docs, model_file).drop("text")


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """`encode`, with the text that the piece ids decode to: (doc_id, piece_ids, text).

    One pass does both, and decodes the ids of each word once.
    """
    def start():
        encoder = worker_encoder(model_file)

        def apply(rows):
            texts = encoder.encode(rows["text"])
            return {"doc_id": rows["doc_id"], "piece_ids": id_lists(texts),
                    "text": ["".join([text for _, text in words]).removeprefix(" ") for words in texts]}
        return apply

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), start,
                       "doc_id long, piece_ids array<int>, text string")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, piece_ids, text) of every row of `encoded` (doc_id, piece_ids); null ids give an empty text.

    Decoding returns the encoded text, except that a word mark in it comes back as a space.
    """
    def start():
        model = PieceModel(model_file)
        return lambda rows: {"doc_id": rows["doc_id"], "piece_ids": rows["piece_ids"],
                             "text": [model.decode(ids or ()).removeprefix(" ") for ids in rows["piece_ids"]]}

    return map_batches(encoded.select("doc_id", "piece_ids"), start, "doc_id long, piece_ids array<int>, text string")


def document_pieces(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document of the table encoded, and the text that its pieces decode to."""
    return encode_and_decode(read_table(spark, tables_dir, "documents"), model_file or tokenizer_path(MODEL_FILE))
