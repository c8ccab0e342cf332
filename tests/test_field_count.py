"""The quote-aware field count agrees with Python's csv module on random
lines made of letters, spaces, quotes and all three separators."""

import csv
import random

import pytest
from pyspark.sql import functions as F

from vigil.sources.url_feed import field_count

ALPHABET = ["a", "b", " ", '"', ",", "\t", ";"]


@pytest.mark.parametrize("sep", ["\t", ",", ";"])
def test_field_count_matches_csv_module(spark, sep):
    rng = random.Random(11)
    lines, want = [], []
    while len(lines) < 3000:
        line = "".join(rng.choice(ALPHABET) for _ in range(rng.randint(1, 16)))
        try:
            n = len(next(csv.reader([line], delimiter=sep, quotechar='"', doublequote=True)))
        except csv.Error:
            continue
        lines.append(line)
        want.append(n)
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = [r.n for r in df.select("i", field_count(F.col("line"), sep).alias("n"))
           .orderBy("i").collect()]
    assert got == want
