"""Counting the tokens of a unigram tokenizer without building them.

The best split of a word into vocabulary pieces has the highest sum of scores.
An Aho-Corasick automaton lists the pieces that end at each character, and the
search carries only the best score and the number of pieces up to there.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stands before every word, as in the vocabulary.
WORD_START = "▁"
#: A character that no piece covers scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Words whose counts a task remembers at a time.
REMEMBERED_WORDS = 400_000


@dataclass(frozen=True)
class Vocabulary:
    pieces: tuple[str, ...]
    scores: tuple[float, ...]


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """The ordinary pieces of a SentencePiece model file and their scores.

    ``path`` defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.  Only the caller reads the file.
    """
    import sentencepiece

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return Vocabulary(tuple(map(model.id_to_piece, ids)), tuple(map(model.get_score, ids)))


class WordCounts(dict):
    """Tokens per word (as UTF-8 bytes), worked out when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in zip(vocabulary.pieces, vocabulary.scores, strict=True):
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(vocabulary.scores) - UNKNOWN_PENALTY

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = count = self.count(WORD_START + word.decode())
        return count

    def count(self, text: str) -> int:
        """Pieces in the best split of ``text``.

        Of equal scores the longest last piece wins.  A character without a piece
        of its own may stand alone as unknown and then counts its UTF-8 bytes.
        """
        ending: list[list[tuple[int, float]]] = [[] for _ in text]
        for end, piece in self.automaton.iter(text):
            ending[end].append(piece)
        scores, counts = [0.0], [0]
        for end, pieces in enumerate(ending):
            best, length = None, 0
            for size, score in pieces:
                total = scores[end + 1 - size] + score
                if best is None or total > best or total == best and size > length:
                    best, length = total, size
            count = counts[end + 1 - length] + 1 if length else 0
            if not any(size == 1 for size, _ in pieces):
                total = scores[end] + self.unknown
                if best is None or total > best:
                    best, count = total, counts[end] + len(text[end].encode())
            scores.append(best)
            counts.append(count)
        return counts[-1]


def token_counts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id, n_words, n_tokens`` of every document.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Words are parted by
    ASCII white space, which itself counts nothing.  A null or empty text has no
    tokens.  Repeated rows are each counted; an empty table gives an empty result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = WordCounts(vocabulary)
        for batch in batches:
            words, tokens = [], []
            for text in batch.column(1):
                parts = (text.as_py() or "").encode().split()
                words.append(len(parts))
                tokens.append(sum(map(counts.__getitem__, parts)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                                             ["doc_id", "n_words", "n_tokens"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(count, f"doc_id {kind}, n_words long, n_tokens long")
