"""Case numbering, tag merges and formulas on built rows."""

import numpy as np
from pyspark.sql import functions as F

from timebill.functions.formulas import compile_formula, evaluate_batch
from timebill.functions.positions import position_by_id


def test_positions_are_dense_over_many_partitions(spark, tmp_path):
    ids = spark.range(1, 3_000_001, numPartitions=16).where("id % 7 <> 0").select((F.col("id") * 3).alias("case_id"))
    ids.repartition(16, F.rand(1)).write.parquet(str(tmp_path / "ids"))
    found = position_by_id(spark.read.parquet(str(tmp_path / "ids")), "case_id")
    # The n-th number that 7 does not divide is n + floor((n - 1) / 6).
    wrong = found.where(F.col("case_id") / 3 != F.col("pos") + F.floor((F.col("pos") - 1) / 6))
    total = ids.count()
    assert (found.count(), found.agg(F.max("pos")).first()[0], wrong.count()) == (total, total, 0)


def test_formulas_reject_unary_plus_and_survive_any_length():
    import pandas as pd

    assert compile_formula("+@") is None and compile_formula("@ * +2") is None and compile_formula("-@ * -2") is not None
    long = " + ".join(["@"] * 5000)
    found = evaluate_batch(pd.Series([long, "@ * 2", "+@"]), pd.Series([1.0, 4.0, 1.0]))
    assert found[1] == 8 and np.isnan(found[2]) and (np.isnan(found[0]) or found[0] == 5000)
