"""Random loads: the one-pass replays and the batch-by-batch merges agree with
a plain Python model of the dimension rules."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from stockroom.plans import silver

PROD = ("product_id bigint, product_name string, category string, price double, "
        "supplier_id bigint, load_ts timestamp")
CUST = ("customer_id bigint, name string, email string, city string, state string, "
        "signup_date date, phone string, load_ts timestamp")

def maybe(s):
    return st.one_of(st.none(), s)
product_row = st.tuples(st.integers(1, 4), maybe(st.sampled_from(["a", "b"])), maybe(st.sampled_from(["x", "y"])),
                        maybe(st.sampled_from([1.0, 2.5])), maybe(st.integers(1, 2)))
loads = st.lists(st.lists(product_row, min_size=1, max_size=6), min_size=1, max_size=4)


def _key(v):
    return (v is None, v if v is not None else 0)


def model_scd2(batches, null_safe):
    """Versions per product after applying each load in order."""
    dims = {}
    for day, rows in enumerate(batches, start=1):
        firsts = {}
        for pid, *vals in rows:
            best = firsts.get(pid)
            if best is None or tuple(map(_key, vals)) < tuple(map(_key, best)):
                firsts[pid] = vals
        for pid, vals in firsts.items():
            vals = [vals[0], vals[1], None if vals[2] is None else Decimal(str(vals[2])).quantize(Decimal("0.01")),
                    None if vals[3] is None else str(vals[3])]
            versions = dims.setdefault(str(pid), [])
            if versions:
                cur = versions[-1]
                diff = [(a != b) if null_safe else (a is not None and b is not None and a != b)
                        for a, b in zip(cur["vals"], vals)]
                if not any(diff):
                    continue
                cur["end"] = day
            versions.append({"vals": vals, "eff": day, "end": None, "version": len(versions) + 1})
    out = []
    for pid, versions in dims.items():
        for v in versions:
            out.append((pid, *v["vals"], dt.date(2025, 1, v["eff"]),
                        None if v["end"] is None else dt.date(2025, 1, v["end"]), v["end"] is None, v["version"]))
    return sorted(out, key=lambda r: tuple(map(_key, r)))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(map(_key, r)))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(batches=loads, null_safe=st.booleans())
def test_product_dimension_matches_model(spark, batches, null_safe):
    data = [(*r, dt.datetime(2025, 1, day, 6)) for day, rs in enumerate(batches, start=1) for r in rs]
    raw = spark.createDataFrame(data, PROD)
    expected = model_scd2(batches, null_safe)
    assert rows(silver.products_dimension(raw, null_safe)) == expected
    dim = None
    for day in range(1, len(batches) + 1):
        batch = silver.products_batch(raw.where(F.dayofmonth("load_ts") == day))
        dim = silver.apply_product_batch(dim, batch, dt.date(2025, 1, day), null_safe)
    assert rows(dim.select(*silver.PRODUCT_DIM_COLUMNS)) == expected


customer_row = st.tuples(st.integers(1, 3), maybe(st.sampled_from(["n", "m"])), maybe(st.sampled_from(["e@x", ""])),
                         maybe(st.sampled_from([1, 2])))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(batches=st.lists(st.lists(customer_row, min_size=1, max_size=5), min_size=1, max_size=4))
def test_customer_dimension_equals_batch_by_batch(spark, batches):
    data = [(cid, name, email, "c", "s", None if d is None else dt.date(2025, 2, d), None,
             dt.datetime(2025, 1, day, 6))
            for day, rs in enumerate(batches, start=1) for cid, name, email, d in rs]
    raw = spark.createDataFrame(data, CUST)
    dim = None
    for day in range(1, len(batches) + 1):
        ts = dt.datetime(2025, 1, day, 6)
        batch = silver.customers_batch(raw.where(F.dayofmonth("load_ts") == day), F.lit(ts))
        dim = silver.apply_customer_batch(dim, batch)
    assert rows(silver.customers_dimension(raw)) == rows(dim.select(*silver.CUSTOMER_DIM_COLUMNS))
