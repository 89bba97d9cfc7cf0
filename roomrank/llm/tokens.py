"""Token ids of whole texts, from a ready byte-level BPE tokenizer file.

A space or line feed between two visible characters always starts a new token
in these files, so the ids of a text are those of its first word followed by
those of each further word with the gap before it. Words repeat, so their ids
are remembered and the tokenizer sees each new word once. The ids equal those
of encoding the whole text in one call.
"""

from __future__ import annotations

import gc
import os
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Id appended to every document.
END_ID = 2


def tokenizer_json(path: str | None = None) -> str:
    """Content of a tokenizer file, to be sent to tasks: executors need no copy of the file.

    ``path`` defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def vocabulary_size(content: str) -> int:
    """Number of ids the tokenizer can give, special tokens included."""
    from tokenizers import Tokenizer

    return Tokenizer.from_str(content).get_vocab_size(with_added_tokens=True)


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids; a null text counts as empty.

    ``remembered`` bounds the words kept in memory; beyond it the memory
    starts afresh, which costs time and changes no result.
    """

    def __init__(self, content: str, remembered: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(content)
        self._special = tuple(token.content for token in self._tokenizer.get_added_tokens_decoder().values())
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        #: Whether an id begins with a space or line feed, which byte-level files write as these letters.
        self._opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self._opens[[number for token, number in vocabulary.items() if token[0] in "ĠĊ"]] = True
        #: Signs that may be cut off a word: no contraction begins with them and no special token ends with them.
        self._signs = "".join(set(string.punctuation) - {"'"} - {token[-1] for token in self._special})
        self._remembered = remembered
        self._words: dict[str, bytes | None] = {}
        self._tails: dict[str, bytes] = {}

    def encode(self, texts: list[str | None] | pa.Array) -> list[bytes]:
        """Ids of each whole text, without the end id."""
        texts = pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts.cast(pa.large_string())
        if not len(texts):
            return []
        # Each text gets a line feed in front, so that its first word has a gap as well. A word after one
        # or two line feeds keeps them as its first characters. Any wider gap leaves a word that is empty
        # or has white space at an end.
        lines = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts.fill_null(""), pa.scalar("\n", pa.large_string()))
        lines = pc.replace_substring(pc.replace_substring(lines, "\n", " \n"), "\n \n", "\n\n")
        split = pc.split_pattern(lines, " ")
        words = split.flatten().dictionary_encode()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()  # ten times faster than to_pylist
        collects = gc.isenabled()
        gc.disable()  # many small objects and no cycles: looking for some would take a sixth of the time
        try:
            if len(self._words) > self._remembered:
                self._words.clear()
                self._tails.clear()
            self._learn({word for word in different if word not in self._words})
            ids = [self._words[word] for word in different]
        finally:
            if collects:
                gc.enable()

        bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
        chosen = words.indices.to_numpy().copy()
        chosen[bounds[:-1]] = len(ids)  # nothing stands before a text's line feed
        wide = np.logical_or.reduceat(np.array([x is None for x in ids] + [False])[chosen], bounds[:-1])
        joined = pa.array([*ids, b""], pa.large_binary()).take(pa.array(chosen))
        _, places, packed = joined.buffers()
        places = np.frombuffer(places, np.int64)[bounds].tolist()
        packed = memoryview(packed or b"")
        return [
            self._whole(texts[i].as_py()) if wide[i] else bytes(packed[places[i] + 4 : places[i + 1]])
            for i in range(len(texts))
        ]

    def _whole(self, text: str | None) -> bytes:
        return np.array(self._tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of each word with the gap before it, or None where the rule on gaps doesn't hold.

        A sign after a letter starts a new token, so a word with signs at its
        end has the ids of the bare word and those of the signs.
        """
        known, ended, spaced, lines, paragraphs = self._words, [], set(), set(), []
        for word in words:
            bare = word.rstrip(self._signs)
            if len(bare) < len(word) and bare[-1:].isalpha():
                ended.append((word, bare))
                if bare in known:
                    continue
            else:
                bare = word
            body = bare.lstrip("\n")
            paragraph = len(bare) - len(body) == 2
            if not body or body[0].isspace() or body[-1].isspace() or (paragraph and body.startswith(self._special)):
                known[bare] = None
            elif len(body) == len(bare):
                spaced.add(bare)
            else:
                lines.add("\n" + body)
                if paragraph:
                    paragraphs.append(bare)
        self._split([" " + word for word in spaced], 1)
        self._split(list(lines), 0)
        for word in paragraphs:
            known[word] = self._tail("\n") + known[word[1:]]
        for word, bare in ended:
            ids = known[bare]
            known[word] = None if ids is None else ids + self._tail(word[len(bare) :])

    def _split(self, words: list[str], gap: int) -> None:
        """Remember words that begin with a gap, without its first ``gap`` characters, from encoding many together."""
        for at in range(0, len(words), 20_000):
            part = words[at : at + 20_000]
            ids = np.array(self._tokenizer.encode_batch_fast(["".join(part)], add_special_tokens=False)[0].ids, "<u4")
            starts, packed = (4 * np.flatnonzero(self._opens[ids])).tolist(), ids.tobytes()
            for word, start, end in zip(part, starts, [*starts[1:], len(packed)], strict=True):
                self._words[word[gap:]] = packed[start:end]

    def _tail(self, signs: str) -> bytes:
        if signs not in self._tails:
            self._tails[signs] = self._whole(signs)
        return self._tails[signs]


def share_tokenizer(spark: SparkSession, content: str) -> Broadcast:
    """A tokenizer file's content, for :func:`shared_encoder` in tasks."""
    return spark.sparkContext.broadcast({"file": content})


def shared_encoder(shared: Broadcast) -> TextEncoder:
    """The worker's encoder. A worker keeps the broadcast between its tasks, and with it the words it has seen."""
    kept = shared.value
    if "encoder" not in kept:
        kept["encoder"] = TextEncoder(kept["file"])
    return kept["encoder"]


def encoded_rows(
    batches: Iterable[pa.RecordBatch], shared: Broadcast, end_id: int, size: int = 8_000_000
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of about ``size`` bytes of batches with a ``text`` column, with each text's ids and the end id."""
    encoder, end = shared_encoder(shared), np.array([end_id], "<u4").tobytes()
    for batch in batches:
        held = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(held // size)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            part = batch.slice(start, stop - start)
            yield part, [ids + end for ids in encoder.encode(part["text"])]
