"""The stored-table jobs return one row per document (or piece) of a whole table, odd rows included."""

from __future__ import annotations

import hashlib
import zlib

import pandas as pd
import pytest

import corpus_pipeline
from roomrank.llm import queries

from . import test_collocations, test_vector_codes, test_web_archives


@pytest.fixture(scope="module")
def documents(odd_dir):
    return pd.read_parquet(f"{odd_dir}/documents.parquet")


@pytest.mark.parametrize("name", ["token_file", "benchmark_leaks", "document_shards", "near_duplicates", "quality_verdicts", "repeated_text", "secret_places"])
def test_one_row_per_document(spark, odd_dir, documents, name):
    found = getattr(queries, name)(spark, odd_dir).toPandas()
    assert sorted(found["doc_id"]) == sorted(documents["doc_id"])


def test_shards_carry_checksums(spark, odd_dir, documents):
    found = queries.document_shards(spark, odd_dir).toPandas().set_index("doc_id")["text_crc32"].to_dict()
    assert found == {i: zlib.crc32((text or "").encode()) for i, text in zip(documents["doc_id"], documents["text"])}


def test_pipeline_keeps_document_columns(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    stages = corpus_pipeline.STAGES
    kept = docs
    for _, stage in stages[1:4]:
        result = stage(spark, kept, odd_dir)
        assert result.columns == docs.columns
        assert 0 < result.count() <= kept.count()
        kept = result
    packed = stages[4][1](spark, kept, odd_dir)
    assert packed.select("doc_id").distinct().count() == kept.count()


def _table(odd_dir, name):
    frame = pd.read_parquet(f"{odd_dir}/{name}.parquet").astype(object)
    return frame.where(frame.notna(), None)


def test_archived_pages_of_a_whole_table(spark, odd_dir):
    pages = _table(odd_dir, "pages")
    found = queries.archived_pages(spark, odd_dir)
    want = [(i, size, digest, kind, to) for i, kind, size, digest, to, _ in test_web_archives.expected(list(pages[["page_id", "url", "html"]].itertuples(index=False)))]
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_fixed_phrases_of_a_whole_table(spark, odd_dir):
    rows = list(_table(odd_dir, "documents")[["lang", "text"]].itertuples(index=False))
    want = test_collocations.scored(test_collocations.counted(rows, 4), 30, 80)
    best = {}
    for lang, phrase, a, first, rest, n, score in sorted(want, key=lambda row: (-row[6], -row[2], row[1].encode())):
        best.setdefault(lang, []).append((lang, len(best.get(lang, [])) + 1, phrase, a, first, rest, n, score))
    got = [tuple(row) for row in queries.fixed_phrases(spark, odd_dir, top=500).collect()]
    assert sorted(got) == sorted(row for rows in best.values() for row in rows[:500])


def test_compressed_vectors_of_a_whole_table(spark, odd_dir):
    frame = pd.read_parquet(f"{odd_dir}/embeddings.parquet")
    usable = frame[[v is not None and not pd.isna(v).any() for v in frame["embedding"]]]
    codes, books = test_vector_codes.plain_codes({i: v.tolist() for i, v in zip(usable["vec_id"], usable["embedding"])})
    labels = {i: None if pd.isna(label) else label for i, label in zip(usable["vec_id"], usable["label"])}
    of_label = {label: sum(error for i, (_, error) in codes.items() if labels[i] == label) for label in set(labels.values())}
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    want = {(i, "".join(f"{n:02x}" for n in numbers), error, of_label[labels[i]], digest) for i, (numbers, error) in codes.items()}
    assert {tuple(row) for row in queries.compressed_vectors(spark, odd_dir).collect()} == want


def test_pipeline_runs_all_stages_over_odd_ids(spark, odd_dir, documents, tmp_path):
    """Repeated, near-equal and toxic texts under null and repeated ids; all texts are made up for the test."""
    toxic = pd.read_parquet(f"{odd_dir}/labels.parquet").query("toxic == 1")["doc_id"]
    plain = documents[~documents["doc_id"].isin(toxic) & documents["text"].notna()].copy()
    largest = int(documents["doc_id"].max())
    clean = " ".join(f"clean{n} river stone" for n in range(50))
    extra = pd.DataFrame({"doc_id": [None, largest + 1, largest + 1, largest + 2, largest + 3], "text": [clean, clean, clean, clean, None]})
    rows = pd.concat([documents, extra])
    rows["doc_id"] = rows["doc_id"].astype("Int64")
    rows.to_parquet(tmp_path / "documents.parquet")
    for name in ("labels", "benchmark"):
        pd.read_parquet(f"{odd_dir}/{name}.parquet").to_parquet(tmp_path / f"{name}.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "piece").toPandas()
    kept = set(pieces["doc_id"])
    assert largest + 1 in kept and largest + 2 not in kept and not pieces["doc_id"].isna().any()
    assert not pieces.duplicated().any()
    assert len(kept & set(toxic)) < 0.4 * len(toxic)  # the rest of the labelled toxic texts have lost their insults
    assert len(kept & set(plain["doc_id"])) > 0.6 * len(plain)
