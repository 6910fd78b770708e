"""Known answers for rounding, date evidence, checks and lag reports on small made-up inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leadline.functions.rates import per_unit_whole, ratio_tenths
from leadline.operators import profiling


def test_amounts_per_unit_are_rounded_once(spark):
    rows = spark.createDataFrame([("4999999.70", 10_000_000), ("5.00", 10), ("-5.00", 10), ("1.00", 0), (None, 3), ("14.99", 10)],
                                 "total string, units long").withColumn("total", F.col("total").cast("decimal(38,2)"))
    got = [r[0] if r[0] is None else int(r[0]) for r in rows.select(per_unit_whole("total", "units")).collect()]
    assert got == [0, 1, -1, None, None, 1]
    assert spark.range(1).select(ratio_tenths(F.lit(4), F.lit(80)), ratio_tenths(F.lit(1), F.lit(3))).first()[:] == (0.1, 0.3)


def test_only_real_dates_are_evidence_of_a_format(spark):
    texts = {"2024-100-05": "unknown", "2024-05-2024": "unknown", "2024-05-06": "ambiguous", "2024-05-26": "yyyy-MM-dd",
             "26.5.2024": "dd.MM.yyyy", "02/30/2024": "unknown", "12/24/2024": "MM/dd/yyyy"}
    rows = spark.createDataFrame([(t,) for t in texts], "v string")
    assert {r[0]: r[1] for r in rows.select("v", profiling.date_reading(F.col("v"))).collect()} == texts


def test_two_formats_of_one_shape_fail_even_when_only_counted(spark):
    evidence = spark.createDataFrame([("99/99/9999", "MM/dd/yyyy", 3), ("99/99/9999", "dd/MM/yyyy", 1), ("9999-99-99", "yyyy-MM-dd", 2)],
                                     "shape string, format string, distinct_values long")
    with pytest.raises(Exception, match="several formats"):
        profiling.infer_date_formats(evidence).count()
    assert profiling.infer_date_formats(evidence.where("format != 'dd/MM/yyyy'")).count() == 2
