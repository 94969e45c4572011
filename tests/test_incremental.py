"""Streaming event fact and file-by-file merges: exact results across restarts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from fixtures import source_frames
from retailstar.operators import cleaning, warehouse
from retailstar.operators.rules import tag_by_rules
from retailstar.plans import upsert
from retailstar.streaming import events as ev


def arrival_files(spark, folder, events, chunks):
    for i, part in enumerate(chunks):
        path = os.path.join(folder, f"arrival-{i:02d}")
        events.where(F.col("rec_no").isin(part)).coalesce(1).write.parquet(path)
        for root, _d, files in os.walk(path):
            for f in files:
                os.utime(os.path.join(root, f), (1_000 + i, 1_000 + i))


def fact_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_stream_matches_batch_fact_and_survives_restart(spark, scratch):
    events = source_frames(spark)["events"]
    src = os.path.join(scratch, "src")
    arrival_files(spark, src, events, [[0, 1], [2, 3], [4, 5]])
    dirs = {k: os.path.join(scratch, k) for k in ("fact", "rej", "cnt", "chk")}
    ev.stream_clean_events(spark, src + "/*", dirs["fact"], dirs["chk"], dirs["rej"], dirs["cnt"],
                           max_files_per_trigger=1, max_batches=1)
    ev.stream_clean_events(spark, src + "/*", dirs["fact"], dirs["chk"], dirs["rej"], dirs["cnt"],
                           max_files_per_trigger=1)
    want = warehouse.fact_events(cleaning.clean_events(events))
    assert fact_rows(ev.read_event_fact(spark, dirs["fact"])) == fact_rows(want)
    counts = {(r.event_date, r.event_type): r.events for r in ev.read_event_counts(spark, dirs["cnt"]).collect()}
    assert counts == {(dt.date(2025, 1, 6), "view"): 2, (dt.date(2025, 3, 9), "click"): 1}
    rejected = spark.read.parquet(dirs["rej"]).select("record_id").collect()
    assert sorted(r.record_id for r in rejected) == ["303", "BAD_ID"]


def test_stream_keeps_earliest_arrival(spark, scratch):
    events = source_frames(spark)["events"]
    # The copy of event 300 (record 5) arrives first here, so it wins.
    late_first = events.withColumn(
        "arrived_at", F.when(F.col("rec_no") == 5, F.lit(dt.datetime(2025, 4, 1))).otherwise(F.col("arrived_at")))
    src = os.path.join(scratch, "src")
    arrival_files(spark, src, late_first, [[5], [0, 1, 2, 3, 4]])
    dirs = {k: os.path.join(scratch, k) for k in ("fact", "rej", "chk")}
    ev.stream_clean_events(spark, src + "/*", dirs["fact"], dirs["chk"], dirs["rej"])
    row = ev.read_event_fact(spark, dirs["fact"]).where("event_id = 300").collect()
    assert [(r.customer_id, r.product_id) for r in row] == [(2, 11)]


def test_redeliveries_are_counted_whatever_the_batches(spark, scratch):
    events = source_frames(spark)["events"]
    # Event 300 is delivered a second time on a later day, and again with another type.
    again = events.where("rec_no = 0").withColumn("arrived_at", F.lit(dt.datetime(2025, 6, 1)))
    events = events.unionByName(again.withColumn("rec_no", F.lit(90).cast("long"))).unionByName(
        again.withColumns({"rec_no": F.lit(91).cast("long"), "event_type": F.lit("click")}))
    src = os.path.join(scratch, "src")
    arrival_files(spark, src, events, [[0, 1], [2, 3], [4, 5], [90], [91]])
    found = []
    for files in (1, 5):
        dirs = {k: os.path.join(scratch, str(files), k) for k in ("fact", "rej", "arr", "chk")}
        run = (spark, src + "/*", dirs["fact"], dirs["chk"], dirs["rej"], None, dirs["arr"])
        if files == 1:
            ev.stream_clean_events(*run, max_files_per_trigger=files, max_batches=2)
        ev.stream_clean_events(*run, max_files_per_trigger=files)
        found.append(fact_rows(ev.read_arrival_counts(spark, dirs["fact"], dirs["arr"])))
        appended = spark.read.parquet(dirs["fact"]).count()
        assert sum(r[1] for r in found[-1]) == appended
    assert found[0] == found[1]
    assert [r[1:] for r in found[0] if r[0] == dt.date(2025, 6, 1)] == [(0, 2)]


def test_logging_a_batch_reads_its_arrivals_once(spark, scratch):
    events = source_frames(spark)["events"]
    # Every record comes twice.
    rows, read = events.collect() * 2, spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    batch = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), events.schema)
    tagged = tag_by_rules(batch, cleaning.events_spec(), passthrough=("arrived_at",))
    rejects, arrivals = os.path.join(scratch, "rej"), os.path.join(scratch, "arr")
    ev.log_arrivals(tagged, 0, rejects, arrivals)
    assert read.value == len(rows)
    logged = spark.read.parquet(rejects).select("rec_no", "record_id", "reason_code").collect()
    assert sorted(map(tuple, logged)) == [(3, "303", "missing_customer_id")] * 2 + [(4, "BAD_ID", "invalid_timestamp")] * 2
    assert [tuple(r)[:2] for r in spark.read.parquet(arrivals).collect()] == [(dt.date(2025, 5, 1), 8)]


def test_upserts_match_batch_tables_and_skip_merged_files(spark, scratch):
    raw = source_frames(spark)
    orders = raw["orders"].withColumn("src_file", F.when(F.col("rec_no") < 6, "a.json").otherwise("b.json"))
    table, rej = os.path.join(scratch, "fact"), os.path.join(scratch, "rej")
    got = upsert.upsert_orders_by_file(spark, orders, table, rej)
    want = warehouse.fact_orders(cleaning.clean_orders(orders))
    assert fact_rows(got) == fact_rows(want)
    stamp = os.path.getmtime(os.path.join(table, "_merged", "a.json"))
    again = upsert.upsert_orders_by_file(spark, orders, table, rej)
    assert fact_rows(again) == fact_rows(want)
    assert os.path.getmtime(os.path.join(table, "_merged", "a.json")) == stamp

    customers = raw["customers"].withColumn("src_file", F.when(F.col("rec_no") < 4, "a.csv").otherwise("b.csv"))
    dim = upsert.upsert_customers_by_file(spark, customers, os.path.join(scratch, "dim"), os.path.join(scratch, "r2"))
    assert fact_rows(dim) == fact_rows(warehouse.dim_customers(cleaning.clean_customers(customers)))


def test_later_files_never_change_merged_rows(spark, scratch):
    orders = source_frames(spark)["orders"]
    want = fact_rows(warehouse.fact_orders(cleaning.clean_orders(orders)))
    # The same orders come again under other names, one before and one after the first in name order.
    first, again = orders.withColumn("src_file", F.lit("m.json")), orders.withColumn("status", F.lit("changed"))
    table, rejects = os.path.join(scratch, "fact"), os.path.join(scratch, "rej")
    assert fact_rows(upsert.upsert_orders_by_file(spark, first, table, rejects)) == want
    for name in ("a.json", "z.json"):
        both = first.unionByName(again.withColumn("src_file", F.lit(name)))
        assert fact_rows(upsert.upsert_orders_by_file(spark, both, table, rejects)) == want
        repeats = spark.read.parquet(rejects).where(F.col("src_file") == name).where("reason_code = 'duplicate_key'")
        assert repeats.count() >= len(want)


def test_merging_reads_the_source_once_however_many_files(spark, scratch, monkeypatch):
    orders = source_frames(spark)["orders"]
    calls = []
    tag = upsert.tag_records
    monkeypatch.setattr(upsert, "tag_records", lambda *a, **k: calls.append(1) or tag(*a, **k))
    many = orders.withColumn("src_file", F.format_string("f%02d.json", "rec_no"))
    upsert.upsert_orders_by_file(spark, many, os.path.join(scratch, "fact"), os.path.join(scratch, "rej"))
    assert len(calls) == 1
