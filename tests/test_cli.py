"""The command-line runner stores a job's result and refuses unknown jobs."""

from __future__ import annotations

import pytest

from textpulse.__main__ import find_job, main
from textpulse.plans import lexicon


def test_runs_a_job_into_a_new_folder(spark, small_dir, tmp_path):
    out = str(tmp_path / "unique_words")
    main(["lexicon_unique", small_dir, out])
    stored = spark.read.parquet(out)
    assert stored.count() == lexicon.lexicon_unique(spark, small_dir).count()
    with pytest.raises(Exception):
        main(["lexicon_unique", small_dir, out])


def test_unknown_job():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    with pytest.raises(SystemExit):
        find_job("F")
