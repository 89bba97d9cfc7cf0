"""Small document rows for the text operators. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

LINE = "all rights to this made up text stay with the people who made it up for the test"


def texts() -> list[str | None]:
    """Null, empty, blank, short, long, copied, edited and oddly spaced texts."""
    rng = random.Random(7)
    words = ["the", "of", "and", "Élan", "river", "stone", "cloud", "naïve", "ten", "42", "x-ray", "don't", "日本", "a"]
    plain = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 90))) for _ in range(60)]
    long = " ".join(rng.choice(words) + str(rng.randint(0, 400)) for _ in range(6000))
    edited = plain[5].split()
    edited[len(edited) // 2] = "changed"
    with_line = [f"{a}\n{LINE}\n{b}" for a, b in zip(plain[:12], plain[12:24])]
    odd = [None, "", " ", "\n\n", "one", "two words", "  wide   gaps \t and\r\n lines ", "\x1c split\x85by odd space ", "x<|endoftext|> y"]
    return [*odd, *plain, *plain[:6], " ".join(edited), long, long[1000:9000], "the " * 300, *with_line, None, ""]


@pytest.fixture(scope="session")
def rows() -> list[tuple[int, str | None]]:
    found = list(enumerate(texts()))
    random.Random(3).shuffle(found)
    return found


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows in several partitions, with further columns that are named like results."""
    clashing = "length string, ids string, shard string, offset string, score string, first string, component_id string, n_words string"
    frame = spark.createDataFrame([(*row, *["x"] * 8) for row in rows], f"doc_id long, text string, {clashing}")
    return frame.repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.filter("false")


@pytest.fixture(scope="session")
def tokenizer() -> str:
    from roomrank.llm.tokens import tokenizer_json

    return tokenizer_json(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="session")
def token_ids(rows, tokenizer) -> dict[int, list[int]]:
    """Each document's ids with the end id, from the tokenizer itself."""
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(tokenizer)
    return {doc_id: [*whole.encode(text or "", add_special_tokens=False).ids, 2] for doc_id, text in rows}
