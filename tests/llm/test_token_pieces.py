"""Words are cut into pieces together, as in the whole text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from breakshot.llm import bpe, jobs

# Made up for the test: words that end, begin or go on where a cut could move.
TEXTS = [
    "it's 12 o'clock, isn't it? a1b2 x_y 'tis we'll", "tabs\tand\n\nlines\n next\r\n line", " leading and  double spaces ", "",
    "a \u00a0b \x1cc \x85d caf\u00e9 \u0e01\u0e33 \U0001f600! e\u0301 x", "end<|endoftext|>begin <|endoftext|> again 3", "word\n 's 're ...\n !!", None,
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load(jobs.vocabulary(jobs.BYTE_VOCABULARY))


def plainly(vocabulary, text):
    """Token ids of a text that is cut as a whole."""
    out = []
    for i, run in enumerate(vocabulary.splitter.split(text)):
        pieces = [] if i % 2 else bpe.PIECES.findall(run)
        out += [vocabulary.special[run]] if i % 2 else vocabulary.merge([p.encode() for p in pieces])[1].tolist() if pieces else []
    return out


def test_words_cut_together_give_the_pieces_of_the_whole_text(vocabulary):
    vocabulary.forget()
    assert vocabulary.encode(pa.array(TEXTS, pa.string())).to_pylist() == [plainly(vocabulary, t or "") for t in TEXTS]


def test_words_are_cut_in_one_go(vocabulary, monkeypatch):
    calls = []

    class Counted:
        def findall(self, text, cut=bpe.PIECES):
            calls.append(text)
            return cut.findall(text)

    monkeypatch.setattr(bpe, "PIECES", Counted())
    sizes, _ = vocabulary.encode_parts([f" no{i}" for i in range(1000)])
    assert len(calls) == 1 and len(sizes) == 1000 and np.all(sizes > 0)
