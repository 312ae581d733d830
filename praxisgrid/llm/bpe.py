"""Byte-pair encoding of whole texts, and decoding.

The encoder keeps a pair occurrence index over many words at once: every mergeable pair
of neighbouring symbols, by rank, with all places where it stands.  It takes the active
ranks in ascending order, merges a pair at all its places, and updates the lists of the
pairs that come and go beside them.  A word costs this once; texts then look their words
up.

Vocabulary, merges, word pattern and special tokens come from a ``tokenizer.json`` file of
the kind that lower-cases, drops white space and marks word ends.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from array import array
from functools import cache
from itertools import chain

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, map_rows

#: Words whose ids a Python worker keeps.
KEPT_WORDS = 300_000


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable, else one from U+0100 on."""
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    other = iter(range(256, 512))
    return [chr(b if b in plain else next(other)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one vocabulary file (its content as text)."""

    def __init__(self, content: str):
        spec = json.loads(content)
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.tokens = {i: t for t, i in vocab.items()}
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.tokens |= {i: t for t, i in self.special.items()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        split = next(x for x in spec["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split")
        self.word = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        letters = _byte_letters()
        self.inner = [vocab[x] for x in letters]
        self.last = [vocab[x + end] for x in letters]
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(spec["model"]["merges"])}
        self.known = {t: [i] for t, i in self.special.items()}

    def encode_batch(self, texts: list[str]) -> list[array]:
        """Token ids of each text."""
        split = [self._words(t) for t in texts]
        if len(self.known) > KEPT_WORDS:
            self.known = {t: [i] for t, i in self.special.items()}
        new = list(set(chain.from_iterable(split)) - self.known.keys())
        self.known.update(zip(new, self._merge(new), strict=True))
        return [array("I", chain.from_iterable(map(self.known.__getitem__, words))) for words in split]

    def decode(self, ids: array) -> str:
        """The tokens' own strings with a space between them."""
        return " ".join(map(self.tokens.__getitem__, ids))

    def _words(self, text: str) -> list[str]:
        """Words in normal form; special tokens stay as they are, and no word equals one."""
        parts = self.split_special.split(text) if "<|" in text else [text]
        out: list[str] = []
        for k, part in enumerate(parts):
            if k % 2:
                out.append(part)
            else:  # letter by letter, so without the rule for a sigma at a word's end
                out += self.word.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return out

    def _merge(self, words: list[str]) -> list[list[int]]:
        """Token ids of each word, by the pair occurrence index."""
        symbol: list[int] = []  # of all words; -1 ends a word, and where a symbol went into another
        starts = []
        for w in words:
            starts.append(len(symbol))
            raw = w.encode()
            symbol += [self.inner[b] for b in raw[:-1]]
            symbol += (self.last[raw[-1]], -1)
        after = list(range(1, len(symbol) + 1))
        before = list(range(-1, len(symbol) - 1))
        merges, places, ranks = self.merges, {}, []

        def note(at: int, pair: tuple[int, int]) -> None:
            if found := merges.get(pair):
                if (rank := found[0]) in places:
                    places[rank][2].append(at)
                else:
                    places[rank] = (pair, found[1], [at])
                    heapq.heappush(ranks, rank)

        for at, pair in enumerate(zip(symbol, symbol[1:], strict=False)):
            note(at, pair)
        while ranks:
            (a, b), merged, found = places.pop(heapq.heappop(ranks))
            for at in sorted(found):
                right = after[at]
                if symbol[at] != a or symbol[right] != b:
                    continue  # one of the two has gone into another symbol since
                symbol[at], symbol[right] = merged, -2
                after[at] = beyond = after[right]
                before[beyond] = at
                if symbol[beyond] >= 0:
                    note(at, (merged, symbol[beyond]))
                if symbol[left := before[at]] >= 0:
                    note(left, (symbol[left], merged))
        return [[s for s in symbol[a:b] if s >= 0] for a, b in zip(starts, [*starts, len(symbol)][1:], strict=True)]


@cache
def _bpe(content: str) -> WordBpe:
    return WordBpe(content)


def encode(df: DataFrame, vocabulary: str) -> DataFrame:
    """``(doc_id, ids binary, decoded string)`` of every row: the token ids of its ``text``
    (little-endian, four bytes each) and what they decode to.

    ``vocabulary`` is the path of a tokenizer.json file that Spark's driver can read.  A null
    or empty text has no ids.  Rows keep their number, repeated ones and ones without doc_id
    too; other columns are not looked at."""
    with open(vocabulary, encoding="utf-8") as f:
        content = f.read()

    def rows(c: dict[str, list]) -> dict[str, list]:
        bpe = _bpe(content)
        ids = bpe.encode_batch([(t or b"").decode() for t in c["text"]])
        return {"doc_id": c["doc_id"], "ids": [x.tobytes() for x in ids], "decoded": list(map(bpe.decode, ids))}

    return map_rows(df.selectExpr("cast(doc_id as long) doc_id", "text"), rows, "doc_id long, ids binary, decoded string", 200)


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens and SHA-256 of the ids and of the decoded text, per document."""
    return token_digests(documents(spark, root))


def token_digests(df: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``encode`` reduced to what tells two encodings apart."""
    out = encode(df, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return out.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
