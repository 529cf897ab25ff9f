"""Epoch-seconds text equals exact decimal arithmetic for any timestamp."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from chronoledger.functions.timestamps import epoch_micros, epoch_text

EPOCH = dt.datetime(1970, 1, 1)


def _expected(ts: dt.datetime) -> str:
    delta = ts - EPOCH
    micros = (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
    text = format(Decimal(micros).scaleb(-6), "f")
    if "." in text:
        text = text.rstrip("0").rstrip(".")
    return text


def test_epoch_text_matches_decimal_arithmetic(spark):
    rnd = random.Random(17)
    values = [EPOCH, EPOCH - dt.timedelta(microseconds=1), EPOCH + dt.timedelta(microseconds=10),
              dt.datetime(2023, 5, 18, 10, 0, 0), dt.datetime(2023, 5, 18, 10, 0, 0, 120000),
              dt.datetime(1969, 12, 31, 23, 59, 59, 500000), dt.datetime(2999, 12, 31, 23, 59, 59)]
    for _ in range(300):
        seconds = rnd.randint(-2_000_000_000, 4_000_000_000)
        micros = rnd.choice([0, 0, rnd.randint(0, 999_999), rnd.randint(0, 99) * 10_000])
        values.append(EPOCH + dt.timedelta(seconds=seconds, microseconds=micros))
    df = spark.createDataFrame([(v,) for v in values], "ts timestamp_ntz")
    rows = df.select("ts", epoch_text("ts").alias("t"), epoch_micros("ts").alias("us")).collect()
    for r in rows:
        assert r.t == _expected(r.ts), r.ts
        assert Decimal(r.us).scaleb(-6) == Decimal(_expected(r.ts))
    assert df.select(epoch_text(F.lit(None).cast("timestamp_ntz")).alias("t")).first().t is None
