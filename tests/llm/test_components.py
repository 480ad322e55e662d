"""Connected components against a plain union of sets."""

from landfall.llm.components import connected_components


def test_hub_chain_and_repeated_links(spark):
    hub = [(50, i) for i in range(100)] + [(50, 7), (7, 50), (50, 50)]
    chain = [(i + 1, i) for i in range(200, 206)]
    links = spark.createDataFrame(hub + chain, "a long, b long")
    found = [tuple(r) for r in connected_components(links).collect()]
    assert sorted(found) == [(i, 0) for i in range(1, 100)] + [(i, 200) for i in range(201, 207)]


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
