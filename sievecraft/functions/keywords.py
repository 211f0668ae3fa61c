"""Find which of many keywords occur in a text, in one pass over it.

The keywords form an Aho-Corasick automaton: a trie whose nodes also point to the longest other
beginning of a keyword that the text could be in.  A text is read once, whether there are thirty
keywords or a million, and overlapping ones are all found.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable

import ahocorasick
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# The function below ships to Python workers by value, so they need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Search:
    """Finds keywords in texts.  The automaton is made at the first text, so once a task and never sent to it."""

    def __init__(self, keywords: list[str]):
        self.keywords, self.automaton = keywords, None

    def __call__(self, text: str) -> Iterable[tuple[int, int]]:
        if self.automaton is None:
            self.automaton = ahocorasick.Automaton()
            for i, keyword in enumerate(self.keywords):
                if keyword:
                    self.automaton.add_word(keyword, i)
            self.automaton.make_automaton()
        return self.automaton.iter(text) if len(self.automaton) else ()


def keywords_in(text: Column, keywords: list[str]) -> Column:
    """The places in ``keywords`` of those that are substrings of ``text``; each once, none for a null text.

    An empty keyword is in every text.
    """
    always, search = [i for i, k in enumerate(keywords) if not k], Search(keywords)

    # A function of single batches, not of all: Spark runs it in one worker with others that read the text.
    @arrow_udf("array<int>")
    def find(texts: pa.Array) -> pa.Array:
        # One text at a time, so that a batch of long texts is never held twice.
        found = ([] if t is None else [*always, *{i for _, i in search(t)}] for t in (t.as_py() for t in texts))
        return pa.array(found, pa.list_(pa.int32()))

    return find(text)
