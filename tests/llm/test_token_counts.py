"""Token counts equal those of the tokenizer itself."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from paymart.llm import token_counts
from paymart.llm.queries import token_counts as counted_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made-up fragments whose borders are easy to get wrong.
FRAGMENTS = ["a", "S", "'s", "'", "'re", "re", "'LL", " ", "\n", "12", "Σ", "é", "é", "İ", "<|endoftext|>", "<|", "\x85", "\x1c", "日本", "½", "."]


def _lengths(texts: list[str | None]) -> list[int]:
    tokenizer = Tokenizer.from_file(PATH)
    return [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]


@pytest.mark.parametrize("grouped", [token_counts.GROUPED, 500])
def test_counts_equal_the_tokenizers(spark, monkeypatch, grouped):
    monkeypatch.setattr(token_counts, "GROUPED", grouped)
    random.seed(1)
    texts = ["".join(random.choices(FRAGMENTS, k=random.randrange(30))) for _ in range(500)] + [None, "", "word " * 50_000, "x" * 20_000]
    rows = [(i // 2, text, "clashing", 1) for i, text in enumerate(texts)] + [(None, "no id", "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string, block int").repartition(5)
    got = token_counts.count_tokens(docs, PATH).collect()
    want = [(r[0], len((r[1] or "").encode()), n) for r, n in zip(rows, _lengths([r[1] for r in rows]), strict=True)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_no_documents(spark):
    assert token_counts.count_tokens(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0


def test_job_counts_every_document(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").collect()
    want = {(d.doc_id, len((d.text or "").encode()), n, n > 2048) for d, n in zip(docs, _lengths([d.text for d in docs]), strict=True)}
    assert {tuple(r) for r in counted_documents(spark, odd_dir).collect()} == want
