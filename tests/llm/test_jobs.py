"""The digests that jobs return, computed again in plain Python from the whole tables."""

from __future__ import annotations

import hashlib
import os
import re

import pytest

from squeezelab.llm import jobs
from tests.llm.test_wordruns import expected as expected_runs
from tests.llm.test_wordruns import looping_texts


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def texts(spark, folder: str) -> dict[int, str | None]:
    return {r.doc_id: r.text for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").collect()}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root) -> str:
    return os.path.join(data_root, request.param)


def test_word_run_digests(spark):
    own = dict(enumerate([*looping_texts(5), None, ""]))
    rows = jobs.word_run_digests(spark.createDataFrame(list(own.items()), "doc_id long, text string")).collect()
    for r in rows:
        _, runs, best, rest = expected_runs(own[r.doc_id])
        assert r.n_runs == len(runs)
        assert tuple(r)[2:6] == ((*best, 1000 * best[1] // best[2]) if best else (None,) * 4)
        assert r.runs_sha256 == sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs))
        assert r.collapsed_sha256 == sha256(rest)
