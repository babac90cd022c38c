"""The CSV field split equals a plain Python statement of the same rule on random lines."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from grovecart.functions.cells import csv_fields


def python_fields(line: str) -> list[str]:
    """Fields split at commas; a field starting with a quote, spaces before it or not, runs to its closing
    quote (a doubled quote inside stands for one), keeping any tail up to the next
    comma. A quote that is never closed is ordinary text."""
    out, i, n = [], 0, len(line)
    while True:
        end = line.find(",", i)
        end = n if end < 0 else end
        value = line[i:end]
        quote = i
        while quote < n and line[quote] == " ":
            quote += 1
        if quote < n and line[quote] == '"':
            j, closed = quote + 1, None
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        j += 2
                        continue
                    closed = j
                    break
                j += 1
            if closed is not None:
                tail_end = line.find(",", closed + 1)
                tail_end = n if tail_end < 0 else tail_end
                value = line[i:quote] + line[quote + 1 : closed].replace('""', '"') + line[closed + 1 : tail_end]
                end = tail_end
        out.append(value)
        if end >= n:
            return out
        i = end + 1


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet='ab,"\t ', max_size=14), min_size=50, max_size=120))
def test_split_matches_python_rule(spark, lines):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = {r.i: r.f for r in df.select("i", csv_fields(F.col("line")).alias("f")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == python_fields(line), line
