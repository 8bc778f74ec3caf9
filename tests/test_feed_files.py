"""Delimited files: every value comes back as it was, however the files are cut."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from shopledger.plans import feed_files
from shopledger.plans.model import Model
from shopledger.sinks.tables import read_table
from shopledger.sources import delimited

VALUES = [None, "", " ", r"\N", r"\\N", '"', '""', ",", "\n", '"\n"', "a\r\nb", '\n\n"x",\n', "é中😀", " lead", "tail ", "a,b", '",\\N,"', "null", "\\", "'"]


@pytest.mark.parametrize("size", [None, 700, 64])
def test_values_survive_at_any_split_size(spark, tmp_path, size):
    # Made-up values that look like the marks of the file format.
    rng = random.Random(2)
    rows = [tuple("".join(x for x in rng.choices(VALUES[1:], k=3)) if rng.random() < 0.3 else rng.choice(VALUES) for _ in range(3)) for _ in range(400)]
    rows[50] = ("long " + "\n" * 500, None, '"' * 301)
    path = str(tmp_path / "files")
    delimited.write(spark.createDataFrame(rows, "a string, b string, c string").repartition(2), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        if size:
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        got = delimited.read(spark, path, ["a", "b", "c"]).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert Counter(map(tuple, got)) == Counter(rows)


def test_values_without_quotes_and_missing_fields(spark, tmp_path):
    (tmp_path / "feed.csv").write_text('a,b,c\n1,,"x ""y"""\n\\N,"\\N"\n2, z ,3')
    got = delimited.read(spark, str(tmp_path / "feed.csv"), ["a", "b", "c"]).collect()
    assert sorted(map(tuple, got), key=str) == [("1", None, 'x "y"'), ("2", " z ", "3"), (None, r"\N", None)]


def test_loaded_feeds_equal_the_given_ones(spark, odd_dir, tmp_path):
    profile = {(r["feed"], r["column_name"]): r for r in feed_files.feed_files_load(spark, odd_dir, str(tmp_path)).collect()}
    given = Model(spark, odd_dir).feeds
    for feed in feed_files.FEEDS:
        rows = given.get(feed).collect()
        loaded = read_table(spark, str(tmp_path / feed)).collect()
        assert Counter(map(tuple, loaded)) == Counter(map(tuple, rows))
        for i, name in enumerate(given.get(feed).columns):
            texts = [r[i] for r in rows if r[i] is not None]
            expected = (len(rows), len(rows) - len(texts), texts.count(""), len(set(texts)), max(map(len, texts), default=None))
            assert tuple(profile[feed, name])[2:] == expected
