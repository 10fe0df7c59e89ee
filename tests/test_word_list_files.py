"""Word lists read from text files."""

from __future__ import annotations

from textpulse.plans.lexicon import lexicon_load
from textpulse.sources.lexicon import lexicon_file_lines


def test_lines_are_numbered_across_splits(spark, tmp_path):
    lines = [f"word{i}\t{i % 5}" if i % 9 else "" for i in range(2000)]
    (tmp_path / "words.txt").write_text("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        found = lexicon_file_lines(spark, str(tmp_path / "words.txt"))
        assert found.select("line_no").inputFiles() and found.count() == 2000
        assert sorted(map(tuple, found.collect())) == list(enumerate(lines, 1))
        entries = lexicon_load(spark, "", file=str(tmp_path / "words.txt")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(tuple, entries)) == [
        (i, *line.split("\t")[:1], int(line.split("\t")[1])) for i, line in enumerate(lines, 1)
        if line]
