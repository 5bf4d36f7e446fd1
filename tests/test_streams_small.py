"""Streaming jobs on small hand-made inputs.

All trips and polls here are made up for the test.
"""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
from strata.sources.snapshots import file_manifest

HEADER = ("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID,"
          "store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount\n")


def _trip_file(root, name, lines):
    d = root / f"source_file={name}"
    d.mkdir(parents=True)
    (d / "part-0.csv").write_text(HEADER + "".join(line + "\n" for line in lines))


def test_manifest_of_nothing_is_empty(spark, tmp_path):
    assert file_manifest(spark, str(tmp_path / "none" / "*.csv")).count() == 0
