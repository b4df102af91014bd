"""Tables kept between the steps of a job."""

import os
from urllib.parse import urlparse

from pyspark.sql import functions as F

from gridspark.session import stored


def test_stored_table_keeps_its_rows_in_a_fraction_of_their_size(spark):
    hours = spark.range(20_000).select("id", *((F.col("id") % 24 * i).cast("double").alias(f"c{i}") for i in range(1, 21)))
    kept = stored(hours)
    assert kept.dtypes == hours.dtypes
    assert kept.exceptAll(hours).isEmpty() and kept.count() == 20_000
    assert sum(os.path.getsize(urlparse(f).path) for f in kept.inputFiles()) < 20_000 * 21 * 8 / 4
