"""Score a text's tokens against weighted word lists, one list per language, in one pass.

Each token is looked up once, in one index over the words of all languages.  So the cost depends
neither on how many languages there are nor on how long their lists are.
"""

from __future__ import annotations

import sys
from collections import Counter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# The function below ships to Python workers by value, so they need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def best_language(text: Column, weights: dict[str, list[tuple[str, int]]]) -> Column:
    """The language whose words weigh most in ``text``, or NULL if none weighs more than 0.

    ``weights`` gives each word its languages and weights.  Tokens are parted by single spaces.
    Ties go to the greatest language code.
    """

    @arrow_udf("string")
    def best(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts:  # one at a time, so that a batch of long texts is never held twice
            totals: Counter = Counter()
            for word in filter(None, map(weights.get, (text.as_py() or "").split(" "))):
                for lang, weight in word:
                    totals[lang] += weight
            score, lang = max(((n, lang) for lang, n in totals.items()), default=(0, None))
            found.append(lang if score > 0 else None)
        return pa.array(found, pa.string())

    return best(text)
