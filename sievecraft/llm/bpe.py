"""Encode and decode texts with a BPE tokenizer file, reusing content-defined chunks.

A text is cut where a rolling hash over its last words says so, so passages that documents
share are cut alike wherever they stand.  Each chunk is encoded once per worker and reused.  A
chunk that is new is put together from its words, each encoded once, if the tokenizer never
lets a token span white space; otherwise it is encoded whole.

Encoding chunks apart can differ from encoding the text at the joins.  Each join is checked by
encoding the words on both sides together; where the result differs from the parts, the two
chunks are encoded again as one, until all joins agree.

Tokenizers that ignore case, or that always part a word from the signs after it, see no
difference between some spellings.  For them, texts are first brought to one spelling, which
leaves fewer different words.

Workers keep words and chunks from task to task, up to a fixed number; words that many texts share
stay longest.  Nothing is shuffled.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import compress, pairwise, product
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from sievecraft.llm.rows import kept_in_worker, packed
from sievecraft.sources.tables import read_table

CHUNK_WORDS = 128
WINDOW = (1, 31, 961)  # weights of the last three words in the rolling hash
PROBES = ("the", "The", "12", "'s", "it's", "--", ".", "<", "é", "语", "x_1")

SPACED = re.compile(rb"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+\Z")
# Signs after a word's last letter.  Apostrophes and what may open a special token are no endings.
SIGNS = "!\"#$%&()*+,-./:;=>?@\\]^_`{|}~"
ENDING = re.compile(rb"(?<=[a-z])(?=[" + re.escape(SIGNS).encode() + rb"]+(?:[\x20\x09-\x0D]|\Z))")

# Of n_tokens, ids_sha256, decoded_sha256, ids and decoded.
ARROW_TYPES = (pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32()), pa.string())

Piece = tuple[int, str, str]  # number of ids, the ids in decimal, the decoded text


class ChunkEncoder:
    """Encodes texts piece by piece, to the same ids as the tokenizer gives for whole texts."""

    MOST_WORDS, MOST_CHUNKS, MOST_JOINS = 250_000, 5_000, 50_000

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self.tokenizer = tokenizer
        # The pieces of the words learned so far, column by column.
        self.lengths = np.zeros(self.MOST_WORDS, np.int32)
        self.ids: list[str] = []
        self.decoded: list[str] = []
        self.hashes = np.zeros(self.MOST_WORDS, np.uint32)
        self.uses = np.zeros(self.MOST_WORDS, np.int32)  # calls of learn() that asked for the word
        self.words: dict[bytes, int] = {}
        self.chunks: dict[bytes, Piece] = {}
        self.joins: dict[tuple[bytes, bytes], bool] = {}
        tokens = sorted(tokenizer.get_vocab().items(), key=lambda t: t[1])
        # Some vocabularies mark the tokens that end a word.
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.array([t.endswith(suffix) for t, _ in tokens]) if suffix and tokens[-1][1] == len(tokens) - 1 else None
        # What stands between words: nothing where white space matters and is kept with the word after it.
        self.glue = b" " if self._same("a \n\n b ", "a b") else b""
        probes = [p.encode() if self.glue else b" " + p.encode() for p in PROBES]
        self.words_stand_alone = all(self._agree(a, b) for a, b in product(probes, probes))
        self.gap = " " if self._encoded(["a b"])[0][2] == "{} {}".format(*(p[2] for p in self._encoded(["a", self.glue and "b" or " b"]))) else ""
        self.ignores_case = self._same("It's The ABC of XYZ", "it's the abc of xyz")
        self.parts_endings = bool(self.glue) and self.words_stand_alone and all(
            self._same(f"end{x} of", f"end {x} of") for x in (*SIGNS, *map("".join, pairwise(SIGNS)), "...", "***", "?!")
        )

    def _encoded(self, texts: list[str]) -> list[Piece]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        decoded = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
        return [(len(i), " ".join(map(str, i)), d) for i, d in zip(ids, decoded)]

    def _same(self, a: str, b: str) -> bool:
        a, b = (x.ids for x in self.tokenizer.encode_batch_fast([a, b], add_special_tokens=False))
        return a == b

    def split(self, text: str | None) -> list[bytes]:
        """The words of a text, in a spelling that the tokenizer can't tell from the text's own.

        Words end before ASCII white space, which is dropped or stays with the next word.  Texts that may
        spell out a special token keep their spelling.
        """
        plain = (text or "").encode("utf-8", "replace")
        if b"<|" not in plain and b"[" not in plain:
            if self.ignores_case:
                plain = plain.lower()
            if self.parts_endings:
                plain = ENDING.sub(b" ", plain)
        return plain.split() if self.glue else SPACED.findall(plain)

    def _agree(self, a: bytes, b: bytes) -> bool:
        """Whether two words have the same ids together as apart."""
        apart_a, apart_b, both = (x.ids for x in self.tokenizer.encode_batch_fast(
            [a.decode(), b.decode(), (a + self.glue + b).decode()], add_special_tokens=False))
        return apart_a + apart_b == both

    def _joins(self, pairs: list[tuple[bytes, bytes]]) -> list[bool]:
        """Whether the words of each pair have the same ids together as apart; all new pairs are encoded in one go."""
        new = [p for p in dict.fromkeys(pairs) if p not in self.joins]
        if len(self.joins) + len(new) > self.MOST_JOINS:
            self.joins.clear()
            new = list(dict.fromkeys(pairs))
        if self.words_stand_alone and new:
            together = self.tokenizer.encode_batch_fast([(a + self.glue + b).decode() for a, b in new], add_special_tokens=False)
            for (a, b), both in zip(new, together):
                apart = " ".join(filter(None, (self.ids[self.words[a]], self.ids[self.words[b]])))
                self.joins[a, b] = apart == " ".join(map(str, both.ids))
        else:
            self.joins.update({p: self._agree(*p) for p in new})
        return [self.joins[p] for p in pairs]

    def _encoded_words(self, words: list[str]) -> list[Piece]:
        """The pieces of single words; words of letters alone are encoded together where their ends can be told."""
        letters = [w.isalpha() for w in words] if self.ends_word is not None and self.glue else [False] * len(words)
        plain = [w for w, x in zip(words, letters) if x]
        lines = [plain[i : i + 100] for i in range(0, len(plain), 100)]
        pieces: dict[str, Piece] = {}
        for line, encoded in zip(lines, self.tokenizer.encode_batch_fast([" ".join(x) for x in lines], add_special_tokens=False)):
            ids = encoded.ids
            ends = (np.nonzero(self.ends_word[ids])[0] + 1).tolist()
            if len(ends) == len(line) and ends[-1] == len(ids):
                parts = [ids[a:b] for a, b in zip([0, *ends], ends)]
                decoded = self.tokenizer.decode_batch(parts, skip_special_tokens=False)
                pieces.update(zip(line, [(len(i), " ".join(map(str, i)), d) for i, d in zip(parts, decoded)]))
        rest = [w for w in words if w not in pieces]
        pieces.update(zip(rest, self._encoded(rest)))
        return [pieces[w] for w in words]

    def _forget(self) -> None:
        """Keep the words that were asked for most often, at most half of the room, and no chunks."""
        uses = self.uses[: len(self.ids)]
        least = max(2, np.partition(uses, -self.MOST_WORDS // 2)[-self.MOST_WORDS // 2] + 1 if len(uses) > self.MOST_WORDS // 2 else 2)
        kept = np.nonzero(uses >= least)[0]
        places = {int(old): new for new, old in enumerate(kept)}
        self.words = {w: places[i] for w, i in self.words.items() if i in places}
        self.ids, self.decoded = ([known[i] for i in kept] for known in (self.ids, self.decoded))
        for known in (self.lengths, self.hashes, self.uses):
            known[: len(kept)] = known[kept]
        self.uses //= 2
        self.chunks.clear()

    def learn(self, words: set[bytes]) -> None:
        """Encode the words that are new, after making room for them."""
        new = words.difference(self.words)
        if len(self.words) + len(new) > self.MOST_WORDS:
            self._forget()
            new = words.difference(self.words)
        self.uses[[self.words[w] for w in words.difference(new)]] += 1
        if (more := len(self.words) + len(new) - len(self.hashes)) > 0:
            self.lengths, self.hashes, self.uses = (np.pad(known, (0, more)) for known in (self.lengths, self.hashes, self.uses))
        ordered = list(new)
        for i in range(0, len(ordered), 10_000):
            part = ordered[i : i + 10_000]
            start = len(self.ids)
            pieces = self._encoded_words([w.decode() for w in part]) if self.words_stand_alone else [(0, "", "")] * len(part)
            self.lengths[start : start + len(part)] = [p[0] for p in pieces]
            self.ids += [p[1] for p in pieces]
            self.decoded += [p[2] for p in pieces]
            self.words.update(zip(part, range(start, start + len(part))))
            self.hashes[start : start + len(part)] = [crc32(w) for w in part]
            self.uses[start : start + len(part)] = 1

    def _chunk(self, words: list[bytes], places: np.ndarray) -> Piece:
        key = places.tobytes()
        if key not in self.chunks:
            if len(self.chunks) >= self.MOST_CHUNKS:
                self.chunks.clear()
            if self.words_stand_alone:
                lengths = self.lengths[places]
                # A word without any token, such as a lone zero-width mark, leaves no gap.
                filled = (places if lengths.all() else places[lengths > 0]).tolist()
                self.chunks[key] = (
                    int(lengths.sum()), " ".join(map(self.ids.__getitem__, filled)), self.gap.join(map(self.decoded.__getitem__, filled))
                )
            else:
                self.chunks[key] = self._encoded([self.glue.join(words).decode()])[0]
        return self.chunks[key]

    def encode(self, words: list[bytes]) -> list[Piece]:
        """The pieces of a text whose words have been learned."""
        if not words:
            return []
        places = np.fromiter(map(self.words.__getitem__, words), np.int32, len(words))
        rolled = np.convolve(self.hashes[places].astype(np.uint64), np.array(WINDOW, np.uint64))[: len(words)]
        cuts = [0, *(np.nonzero(rolled % CHUNK_WORDS == 0)[0] + 1).tolist()]
        cuts = [*cuts, len(words)] if cuts[-1] < len(words) else cuts
        # A join that changes the ids is no join: its two chunks are encoded as one.
        inner = cuts[1:-1]
        cuts = [0, *compress(inner, self._joins([(words[c - 1], words[c]) for c in inner])), len(words)]
        return [p for a, b in pairwise(cuts) if (p := self._chunk(words[a:b], places[a:b]))[0]]


def encode_documents(docs: DataFrame, tokenizer_file: str, keep_ids: bool = False) -> DataFrame:
    """Token ids of every row's whole text and the text that they decode to, as digests or in full.

    Adds n_tokens, ids_sha256 (of the decimal ids joined by one space) and decoded_sha256 to
    doc_id; with ``keep_ids`` also ids (array) and decoded.  No special tokens are added; special
    tokens that a text spells out are encoded as such.  A null or empty text has no tokens and
    decodes to an empty text.  Repeated rows are encoded each; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    kind = "n_tokens long, ids_sha256 string, decoded_sha256 string" + (", ids array<int>, decoded string" if keep_ids else "")

    @arrow_udf(kind)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Every core has a worker of its own; more threads in each would only take memory and time.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = kept_in_worker(tokenizer_file, lambda: ChunkEncoder(Tokenizer.from_str(shared.value)))
        for texts in batches:
            # A few texts at a time: their words and ids are much larger than the texts.
            for i in range(0, len(texts), 500):
                part = [encoder.split(t.as_py()) for t in texts[i : i + 500]]
                encoder.learn(set().union(*part))
                out = []
                for words in part:
                    pieces = encoder.encode(words)
                    ids, decoded = " ".join(p[1] for p in pieces), encoder.gap.join(p[2] for p in pieces)
                    row = [sum(p[0] for p in pieces), *(hashlib.sha256(x.encode()).hexdigest() for x in (ids, decoded))]
                    out.append([*row, np.array(ids.split(), np.int32), decoded] if keep_ids else row)
                yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), ARROW_TYPES)], [c.split()[0] for c in kind.split(", ")])

    return docs.select("doc_id", encode("text").alias("e")).select("doc_id", "e.*")


def tokenized(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` packed with the ids of their texts: columns row and ids, ready to write as training input."""
    rows = packed(docs).select(F.col("row").alias("doc_id"), F.col("row.text").alias("text"))
    return encode_documents(rows, tokenizer_file, keep_ids=True).select(F.col("doc_id").alias("row"), "n_tokens", "ids")


def token_digests_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document by the word tokenizer in the folder that TOKENIZER_DIR names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(read_table(spark, base_dir, "documents"), path)
