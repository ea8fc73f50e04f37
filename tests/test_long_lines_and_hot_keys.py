"""Lines full of quotes, numbers at line ends, exact pair counts and graph hubs."""

import re

from pyspark.sql import functions as F

from tallyho.functions import text
from tallyho.operators import graph

OUTSIDE_QUOTES = re.compile(r',(?=(?:[^"]*"[^"]*")*[^"]*$)')


def test_quoted_split_equals_the_lookahead_rule(spark):
    lines = ['a,"b,c",d', '"a,b', 'a",b",c"', '"",,"x,",y', ',"a"', 'a,b,"",', '"', ""]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(text.split_quoted_csv(F.col("line"))).collect()]
    assert got == [OUTSIDE_QUOTES.split(x.rstrip(",")) for x in lines]


def test_a_line_with_many_quotes_is_split(spark):
    line = F.concat(F.repeat(F.lit('"a,b",'), 100_000), F.lit("end"))
    assert spark.range(1).select(F.size(text.split_quoted_csv(line))).first()[0] == 100_001


def test_numbers_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("17",), ("17\r",), ("17\n",), ("1.5\r",)], "t string")
    rows = df.select(text.to_long(F.col("t")), text.to_double(F.col("t"))).collect()
    assert [tuple(r) for r in rows] == [(17, 17.0), (None, None), (None, None), (None, None)]


def test_a_hub_is_split_and_keeps_its_component(spark, monkeypatch):
    monkeypatch.setattr(graph, "EDGES_PER_TASK", 500)
    hub = spark.range(1, 2001).select(F.lit(5000).cast("bigint").alias("src"), F.col("id").alias("dst"))
    chain = spark.range(6000, 6010).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    found = graph.connected_components(hub.union(chain)).groupBy("component").count().collect()
    assert {r.component: r["count"] for r in found} == {1: 2001, 6000: 11}
