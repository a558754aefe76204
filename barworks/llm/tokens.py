"""Count the tokens of texts as a tokenizer file defines them.

Most words of a text are one token.  Which ones is settled beforehand: every
vocabulary string is encoded alone, and those that give one token go into a table.
Counting then splits a text into words, looks them up, and merges only the rest.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.llm.texts import add_text_columns
from barworks.sources.tables import read_table

TOKEN_LIMIT = 2048
WORD_END = "</w>"
REMEMBERED_WORDS = 500_000  # merged words that a task keeps the count of

# Characters whose normal form, lower case and class do not depend on their
# neighbours or on a library's Unicode version.  Other texts go through the
# tokenizer as a whole.
_OTHER = r"[^\t\n\r\x20-\x7e¡-¬®-įı-ɏ‐-‧€]"


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write bytes with.

    Printable bytes stand for themselves, the others for the characters from 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordCounts(dict):
    """Tokens of each word: proven single tokens first, merged words as they come."""

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        letters = byte_letters()
        words = []
        for entry in tokenizer.get_vocab(with_added_tokens=False):
            if entry.endswith(WORD_END):
                try:
                    words.append(bytes(letters[c] for c in entry[: -len(WORD_END)]).decode())
                except (KeyError, UnicodeDecodeError):  # a special entry, or part of a character
                    continue
        for word, encoded in zip(words, tokenizer.encode_batch(words, add_special_tokens=False)):
            if len(encoded.ids) == 1:
                self[word] = 1

    def __missing__(self, word: str) -> int:
        n = len(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(self) < REMEMBERED_WORDS and len(word) <= 64:
            self[word] = n
        return n


class TokenCounter:
    """Counts the tokens of one text at a time with a tokenizer given as JSON."""

    def __init__(self, definition: str):
        import regex
        from tokenizers import Tokenizer

        parts = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        steps = [s["type"] for s in (parts["normalizer"] or {}).get("normalizers", [])]
        splits = [s.get("pattern", {}).get("Regex") for s in (parts["pre_tokenizer"] or {}).get("pretokenizers", [])]
        # the table holds for lower-cased words that the pattern cuts out
        self.shortcut = (
            steps == ["NFC", "Replace", "Lowercase"] and len(splits) == 2 and bool(splits[0])
            and parts["model"]["end_of_word_suffix"] == WORD_END
        )
        if self.shortcut:
            special = "|".join(regex.escape(t["content"]) for t in parts["added_tokens"])
            self.whole = regex.compile(f"{_OTHER}|{special}" if special else _OTHER)
            self.words = regex.compile(splits[0])
            self.counts = WordCounts(self.tokenizer)

    def count(self, text: str) -> int:
        if not self.shortcut or self.whole.search(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return sum(map(self.counts.__getitem__, self.words.findall(text.lower())))


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` with ``n_tokens`` of its text, without added begin and end tokens.

    ``tokenizer_file`` is a JSON file of the tokenizers library; it is read once and
    sent to the tasks.  Texts are neither cut nor padded, and special strings
    inside them count as the library takes them.  Null and empty texts have 0
    tokens.  A column that is already named n_tokens is replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def start():
        counter = TokenCounter(definition.value)
        return lambda texts: [[counter.count(t.decode("utf-8", "replace")) for t in texts]]

    return add_text_columns(docs, start, "n_tokens long")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a training context."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
