import numpy as np
import pytest
from pyspark.sql import functions as F

from svodka.plans import linkage


def test_labels_and_row_order_change_no_weight(spark, root, tmp_path):
    for name in ("party_records", "match_labels"):
        table = spark.read.parquet(f"{root}/{name}.parquet").repartition(5)
        if name == "match_labels":
            table = table.withColumn("same_party", F.lit(True))
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    columns = [*linkage.PAIR, "weight"]
    assert sorted(linkage.unlabelled_party_matching(spark, str(tmp_path)).select(*columns).collect()) == \
        sorted(linkage.unlabelled_party_matching(spark, root).select(*columns).collect())


def test_finds_the_shares_that_made_the_patterns():
    rng = np.random.default_rng(1)
    match = rng.random(50_000) < 0.3
    columns = [np.where(rng.random(50_000) < np.where(match, same, other), 2, 1) for same, other in ((0.9, 0.05), (0.8, 0.1), (0.95, 0.3))]
    patterns, counts = np.unique(np.column_stack(columns), axis=0, return_counts=True)
    weight, probability = linkage.learn_weights(patterns, counts.astype(float))
    assert counts @ probability / 50_000 == pytest.approx(0.3, abs=0.03)
    assert weight[-1] == pytest.approx(np.log2(0.9 / 0.05 * 0.8 / 0.1 * 0.95 / 0.3), abs=0.7)
